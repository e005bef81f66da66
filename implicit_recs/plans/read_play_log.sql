-- Valid plays: all fields present, ids within 32 bits.
WITH plays AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(artist_id AS INTEGER) AS item, CAST(play_count AS DOUBLE) AS rating
  FROM play_log
  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND artist_id BETWEEN -2147483648 AND 2147483647
)
SELECT * FROM plays
