WITH toks AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM rating_lines
),
typed AS (
  SELECT file_name, line_no, line, len(t) AS nt,
         CASE WHEN regexp_full_match(t[1], '[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS u,
         CASE WHEN regexp_full_match(t[2], '[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS i,
         CASE WHEN regexp_full_match(t[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(t[3] AS DOUBLE) END AS x
  FROM toks WHERE len(t) > 0
),
parsed AS (
  SELECT file_name, line_no, line,
         (nt >= 3 AND u IS NOT NULL AND i IS NOT NULL AND x IS NOT NULL) AS valid, u, i, x
  FROM typed
)
SELECT file_name, line_no, valid, CASE WHEN valid THEN u END AS user_id, CASE WHEN valid THEN i END AS item_id, CASE WHEN valid THEN x END AS rating FROM parsed
