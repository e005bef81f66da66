-- The ten titles with the most similar audiences for every title, over all pairs that share a viewer.
WITH views AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(item_id AS INTEGER) AS item, CAST(view_count AS DOUBLE) AS rating
  FROM view_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND view_count IS NOT NULL AND watch_time IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND item_id BETWEEN -2147483648 AND 2147483647
),
pairs AS (SELECT DISTINCT "user", item FROM views),
sizes AS (SELECT item, count(*) AS n FROM pairs GROUP BY item),
common AS (
  SELECT a.item, b.item AS similar_item, count(*) AS common_users
  FROM pairs a JOIN pairs b ON a."user" = b."user" AND a.item <> b.item
  GROUP BY ALL
),
scored AS (
  SELECT c.*, common_users / CAST(s.n + t.n - common_users AS DOUBLE) AS similarity
  FROM common c JOIN sizes s ON s.item = c.item JOIN sizes t ON t.item = c.similar_item
)
SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY similarity DESC, similar_item) AS INTEGER) AS rank,
       similar_item, common_users, similarity
FROM scored
QUALIFY rank <= 10
