-- Every viewer's top ten stand-in titles, watched or new.
WITH views AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(item_id AS INTEGER) AS item, CAST(view_count AS DOUBLE) AS rating
  FROM view_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND view_count IS NOT NULL AND watch_time IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND item_id BETWEEN -2147483648 AND 2147483647
),
users AS (
  SELECT "user",
  ((('0x' || substr(md5(concat_ws(':', 'user', "user", 0)), 1, 8))::BIGINT % 33) - 16) / 16e0 AS f0,
  ((('0x' || substr(md5(concat_ws(':', 'user', "user", 1)), 1, 8))::BIGINT % 33) - 16) / 16e0 AS f1,
  ((('0x' || substr(md5(concat_ws(':', 'user', "user", 2)), 1, 8))::BIGINT % 33) - 16) / 16e0 AS f2,
  ((('0x' || substr(md5(concat_ws(':', 'user', "user", 3)), 1, 8))::BIGINT % 33) - 16) / 16e0 AS f3
  FROM (SELECT DISTINCT "user" FROM views)
),
items AS (
  SELECT item,
  ((('0x' || substr(md5(concat_ws(':', 'item', item, 0)), 1, 8))::BIGINT % 33) - 16) / 16e0 AS f0,
  ((('0x' || substr(md5(concat_ws(':', 'item', item, 1)), 1, 8))::BIGINT % 33) - 16) / 16e0 AS f1,
  ((('0x' || substr(md5(concat_ws(':', 'item', item, 2)), 1, 8))::BIGINT % 33) - 16) / 16e0 AS f2,
  ((('0x' || substr(md5(concat_ws(':', 'item', item, 3)), 1, 8))::BIGINT % 33) - 16) / 16e0 AS f3
  FROM (SELECT DISTINCT item FROM views)
),
scored AS (
  SELECT "user", item, u.f0 * i.f0 + u.f1 * i.f1 + u.f2 * i.f2 + u.f3 * i.f3 AS prediction
  FROM users u CROSS JOIN items i
),
top AS (
  SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY prediction DESC, item) AS INTEGER) AS rank, item, prediction
  FROM scored
  QUALIFY rank <= 10
)
SELECT t.*, EXISTS (SELECT 1 FROM views v WHERE v."user" = t."user" AND v.item = t.item) AS seen FROM top t
