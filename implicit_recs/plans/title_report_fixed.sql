-- Viewer 50000000 history and stand-in top five, with titles.
WITH views AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(item_id AS INTEGER) AS item, CAST(view_count AS DOUBLE) AS rating
  FROM view_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND view_count IS NOT NULL AND watch_time IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND item_id BETWEEN -2147483648 AND 2147483647
),
title_fields AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM title_lines
),
titles AS (
  SELECT CAST(f[1] AS INTEGER) AS id, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title
  FROM title_fields WHERE line IS NOT NULL AND len(f) >= 2 AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY prediction DESC, item) AS INTEGER) AS rank, item, prediction FROM (
    SELECT item, ((((('0x' || substr(md5(concat_ws(':', 'user', 50000000, 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', 50000000, 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', 50000000, 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', 50000000, 3)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 3)), 1, 8))::BIGINT % 33) - 16) / 16e0)) AS prediction FROM (SELECT DISTINCT item FROM views))
  ORDER BY prediction DESC, item LIMIT 5
)
SELECT 'history' AS list, CAST(NULL AS INTEGER) AS rank, h.item, t.title, CAST(NULL AS DOUBLE) AS prediction
FROM (SELECT DISTINCT item FROM views WHERE "user" = 50000000) h JOIN titles t ON t.id = h.item
UNION ALL
SELECT 'recommended' AS list, top.rank, top.item, t.title, top.prediction FROM top JOIN titles t ON t.id = top.item
