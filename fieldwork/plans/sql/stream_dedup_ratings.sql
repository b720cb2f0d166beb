SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at, source FROM user_ratings
