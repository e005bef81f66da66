-- Catalog rows of the raw artist ids listener 1000000 played.
WITH plays AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(artist_id AS INTEGER) AS item, CAST(play_count AS DOUBLE) AS rating
  FROM play_log
  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND artist_id BETWEEN -2147483648 AND 2147483647
),
artists AS (
  SELECT CAST(substr(line, 1, strpos(line, chr(9)) - 1) AS INTEGER) AS id,
         regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
  FROM artist_lines
  WHERE line IS NOT NULL AND strpos(line, chr(9)) > 0 AND (regexp_full_match(substr(line, 1, strpos(line, chr(9)) - 1), '[+-]?[0-9]+') AND TRY_CAST(substr(line, 1, strpos(line, chr(9)) - 1) AS INTEGER) IS NOT NULL)
)
SELECT a.* FROM artists a WHERE a.id IN (SELECT item FROM plays WHERE "user" = 1000000)
