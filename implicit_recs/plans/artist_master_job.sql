-- Artists with all ids that lead to them, walking every alias chain step by step.
WITH RECURSIVE alias_fields AS (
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
plays AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(artist_id AS INTEGER) AS item, CAST(play_count AS DOUBLE) AS rating
  FROM play_log
  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND artist_id BETWEEN -2147483648 AND 2147483647
),
artists AS (
  SELECT line_id, CAST(substr(line, 1, strpos(line, chr(9)) - 1) AS INTEGER) AS id,
         regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
  FROM artist_lines
  WHERE line IS NOT NULL AND strpos(line, chr(9)) > 0 AND (regexp_full_match(substr(line, 1, strpos(line, chr(9)) - 1), '[+-]?[0-9]+') AND TRY_CAST(substr(line, 1, strpos(line, chr(9)) - 1) AS INTEGER) IS NOT NULL)
),
walk AS (
  SELECT alias AS id, canonical AS node FROM alias_map
  UNION
  SELECT w.id, m.canonical FROM walk w JOIN alias_map m ON w.node = m.alias
),
ends AS (
  SELECT id, min(node) AS artist FROM walk
  WHERE node NOT IN (SELECT alias FROM alias_map) OR node IN (SELECT id FROM walk WHERE id = node)
  GROUP BY id
),
ids AS (
  SELECT id FROM artists UNION SELECT alias FROM alias_map UNION SELECT canonical FROM alias_map UNION SELECT item FROM plays
),
artist_of AS (SELECT i.id, coalesce(e.artist, i.id) AS artist FROM ids i LEFT JOIN ends e ON i.id = e.id),
audience AS (
  SELECT artist, count(DISTINCT "user") AS listeners, CAST(sum(rating) AS BIGINT) AS plays
  FROM plays JOIN artist_of ON item = id GROUP BY artist
),
names AS (SELECT id, arg_min(name, line_id) AS name FROM artists GROUP BY id)
SELECT a.artist, any_value(n.name) AS name, count(*) AS n_ids,
       coalesce(any_value(u.listeners), 0) AS listeners, coalesce(any_value(u.plays), 0) AS plays
FROM artist_of a LEFT JOIN names n ON n.id = a.artist LEFT JOIN audience u ON u.artist = a.artist
GROUP BY a.artist
