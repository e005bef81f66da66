-- Top ten already watched.
WITH views AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(item_id AS INTEGER) AS item, CAST(view_count AS DOUBLE) AS rating
  FROM view_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND view_count IS NOT NULL AND watch_time IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND item_id BETWEEN -2147483648 AND 2147483647
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY prediction DESC, item) AS INTEGER) AS rank, item, prediction FROM (
    SELECT item, ((((('0x' || substr(md5(concat_ws(':', 'user', 50000000, 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', 50000000, 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', 50000000, 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', 50000000, 3)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 3)), 1, 8))::BIGINT % 33) - 16) / 16e0)) AS prediction FROM (SELECT DISTINCT item FROM views))
  ORDER BY prediction DESC, item LIMIT 10
)
SELECT * FROM top WHERE item IN (SELECT item FROM views WHERE "user" = 50000000)
