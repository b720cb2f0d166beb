WITH cat AS (
  SELECT line_no, line, len(f) AS nf, f[1] AS f1, f[2] AS f2,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id
  FROM (
    SELECT line_no, line, string_split(txt, '|') AS f, txt
    FROM (
      SELECT line_no, line,
             decode(unhex(array_to_string(list_filter(
                 list_transform(range(CAST(len(hex(line)) / 2 AS BIGINT)), lambda i: substr(hex(line), CAST(2 * i + 1 AS BIGINT), 2)),
                 lambda p: p[1] < '8'), ''))) AS txt
      FROM catalog_lines
    )
  ) WHERE txt <> ''
),
parsed AS (
  SELECT line_no, line, (nf >= 2 AND id IS NOT NULL) AS valid,
         CASE WHEN nf >= 2 AND id IS NOT NULL THEN id END AS item_id,
         CASE WHEN nf >= 2 AND id IS NOT NULL THEN f2 END AS title
  FROM cat
),
titles AS (
  SELECT item_id, arg_max(title, line_no) AS title, max(line_no) AS line_no FROM parsed WHERE valid GROUP BY item_id
)
SELECT item_id, title, line_no FROM titles
