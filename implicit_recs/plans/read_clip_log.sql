-- Clip lines with exactly three integer fields and a user.
WITH lines AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM clip_lines
)
SELECT CAST(f[1] AS INTEGER) AS "user", CAST(f[2] AS INTEGER) AS item, CAST(CAST(f[3] AS INTEGER) AS DOUBLE) AS rating
FROM lines
WHERE line IS NOT NULL AND len(f) = 3 AND f[1] <> '' AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
