-- Title lines: field one id, field two trimmed title.
WITH title_fields AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM title_lines
),
titles AS (
  SELECT CAST(f[1] AS INTEGER) AS id, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title
  FROM title_fields WHERE line IS NOT NULL AND len(f) >= 2 AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)
)
SELECT * FROM titles
