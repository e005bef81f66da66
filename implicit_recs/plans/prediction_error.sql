-- Error over the k*k join.
WITH views AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(item_id AS INTEGER) AS item, CAST(view_count AS DOUBLE) AS rating
  FROM view_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND view_count IS NOT NULL AND watch_time IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND item_id BETWEEN -2147483648 AND 2147483647
),
jap AS (
  SELECT v."user", v.item, v.rating, p.prediction
  FROM views v JOIN (SELECT "user", item, ((((('0x' || substr(md5(concat_ws(':', 'user', "user", 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', "user", 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', "user", 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', "user", 3)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 3)), 1, 8))::BIGINT % 33) - 16) / 16e0)) AS prediction FROM views) p
    ON v."user" = p."user" AND v.item = p.item
)
SELECT CAST(count(*) AS BIGINT) AS n_rows, avg((rating - prediction) ^ 2) AS mse, sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM jap
