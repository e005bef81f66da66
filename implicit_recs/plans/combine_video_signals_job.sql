-- Views, watch hours and clip seconds of each viewer and title.
WITH watch AS (
  SELECT CAST(trunc(user_key) AS INTEGER) AS "user", CAST(trunc(item_key) AS INTEGER) AS item, watch_hours AS rating
  FROM watch_log
  WHERE user_key IS NOT NULL AND item_key IS NOT NULL AND watch_hours IS NOT NULL
    AND NOT isnan(user_key) AND NOT isnan(item_key)
    AND user_key > -2147483649 AND user_key < 2147483648 AND item_key > -2147483649 AND item_key < 2147483648
),
lines AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM clip_lines
),
clips AS (
SELECT CAST(f[1] AS INTEGER) AS "user", CAST(f[2] AS INTEGER) AS item, CAST(CAST(f[3] AS INTEGER) AS DOUBLE) AS rating
FROM lines
WHERE line IS NOT NULL AND len(f) = 3 AND f[1] <> '' AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
),
views AS (
  SELECT DISTINCT ON (view_id) CAST(user_id AS INTEGER) AS "user", CAST(item_id AS INTEGER) AS item, view_count
  FROM view_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND view_count IS NOT NULL AND watch_time IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND item_id BETWEEN -2147483648 AND 2147483647
)
SELECT "user", item, v.views, w.watch_hours, c.clip_seconds
FROM (SELECT "user", item, CAST(sum(view_count) AS BIGINT) AS views FROM views GROUP BY ALL) v
FULL JOIN (SELECT "user", item, sum(rating) AS watch_hours FROM watch WHERE NOT isnan(rating) GROUP BY ALL) w USING ("user", item)
FULL JOIN (SELECT "user", item, CAST(sum(rating) AS BIGINT) AS clip_seconds FROM clips GROUP BY ALL) c USING ("user", item)
