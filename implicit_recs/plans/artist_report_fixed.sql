-- Listener 1000000 stand-in top ten artists, seen or new, with names.
WITH plays AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(artist_id AS INTEGER) AS item, CAST(play_count AS DOUBLE) AS rating
  FROM play_log
  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND artist_id BETWEEN -2147483648 AND 2147483647
),
alias_fields AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM alias_lines
),
strict_aliases AS (
  SELECT line_id, CAST(f[1] AS INTEGER) AS alias, CAST(f[2] AS INTEGER) AS canonical
  FROM alias_fields
  WHERE line IS NOT NULL AND len(f) = 2 AND f[1] <> '' AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)
),
alias_map AS (
  SELECT alias, arg_max(canonical, line_id) AS canonical FROM strict_aliases GROUP BY alias
),
canon AS (
  SELECT p."user", coalesce(m.canonical, p.item) AS item, p.rating
  FROM plays p LEFT JOIN alias_map m ON p.item = m.alias
),
artists AS (
  SELECT CAST(substr(line, 1, strpos(line, chr(9)) - 1) AS INTEGER) AS id,
         regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
  FROM artist_lines
  WHERE line IS NOT NULL AND strpos(line, chr(9)) > 0 AND (regexp_full_match(substr(line, 1, strpos(line, chr(9)) - 1), '[+-]?[0-9]+') AND TRY_CAST(substr(line, 1, strpos(line, chr(9)) - 1) AS INTEGER) IS NOT NULL)
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY prediction DESC, item) AS INTEGER) AS rank, item, prediction FROM (
    SELECT item, ((((('0x' || substr(md5(concat_ws(':', 'user', 1000000, 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', 1000000, 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', 1000000, 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', 1000000, 3)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 3)), 1, 8))::BIGINT % 33) - 16) / 16e0)) AS prediction FROM (SELECT DISTINCT item FROM canon))
  ORDER BY prediction DESC, item LIMIT 10
)
SELECT top.rank, top.item, a.name, top.prediction, top.item IN (SELECT item FROM canon WHERE "user" = 1000000) AS seen
FROM top JOIN artists a ON a.id = top.item
