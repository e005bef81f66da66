-- Two-field catalog rows of the titles in viewer 50000000's clip lines.
WITH lines AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM clip_lines
),
clips AS (
SELECT CAST(f[1] AS INTEGER) AS "user", CAST(f[2] AS INTEGER) AS item, CAST(CAST(f[3] AS INTEGER) AS DOUBLE) AS rating
FROM lines
WHERE line IS NOT NULL AND len(f) = 3 AND f[1] <> '' AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
),
title_fields AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM title_lines
),
titles AS (
  SELECT CAST(f[1] AS INTEGER) AS id, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title
  FROM title_fields WHERE line IS NOT NULL AND len(f) = 2 AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)
)
SELECT t.* FROM titles t WHERE t.id IN (SELECT item FROM clips WHERE "user" = 50000000)
