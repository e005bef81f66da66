-- Artist lines: id before the first tab, trimmed rest as name.
WITH artists AS (
  SELECT CAST(substr(line, 1, strpos(line, chr(9)) - 1) AS INTEGER) AS id,
         regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
  FROM artist_lines
  WHERE line IS NOT NULL AND strpos(line, chr(9)) > 0 AND (regexp_full_match(substr(line, 1, strpos(line, chr(9)) - 1), '[+-]?[0-9]+') AND TRY_CAST(substr(line, 1, strpos(line, chr(9)) - 1) AS INTEGER) IS NOT NULL)
)
SELECT * FROM artists
