-- Watch rows, ids truncated toward zero.
WITH watch AS (
  SELECT CAST(trunc(user_key) AS INTEGER) AS "user", CAST(trunc(item_key) AS INTEGER) AS item, watch_hours AS rating
  FROM watch_log
  WHERE user_key IS NOT NULL AND item_key IS NOT NULL AND watch_hours IS NOT NULL
    AND NOT isnan(user_key) AND NOT isnan(item_key)
    AND user_key > -2147483649 AND user_key < 2147483648 AND item_key > -2147483649 AND item_key < 2147483648
)
SELECT * FROM watch
