-- Viewer 50000000 paired with every viewed title.
WITH views AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(item_id AS INTEGER) AS item, CAST(view_count AS DOUBLE) AS rating
  FROM view_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND view_count IS NOT NULL AND watch_time IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND item_id BETWEEN -2147483648 AND 2147483647
)
SELECT DISTINCT item, 50000000 AS "user" FROM views
