-- Accepted catalog rows and distinct loose alias keys.
WITH alias_fields AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM alias_lines
),
loose_aliases AS (
  SELECT line_id, CAST(f[1] AS INTEGER) AS alias, CAST(f[2] AS INTEGER) AS canonical
  FROM alias_fields
  WHERE line IS NOT NULL AND len(f) >= 2 AND f[1] <> '' AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)
),
artists AS (
  SELECT CAST(substr(line, 1, strpos(line, chr(9)) - 1) AS INTEGER) AS id,
         regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
  FROM artist_lines
  WHERE line IS NOT NULL AND strpos(line, chr(9)) > 0 AND (regexp_full_match(substr(line, 1, strpos(line, chr(9)) - 1), '[+-]?[0-9]+') AND TRY_CAST(substr(line, 1, strpos(line, chr(9)) - 1) AS INTEGER) IS NOT NULL)
)
SELECT (SELECT count(*) FROM artists) AS n_artists, (SELECT count(DISTINCT alias) FROM loose_aliases) AS n_aliases
