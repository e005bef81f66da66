-- Sessions of each listener's plays, from running totals over all their plays in order.
WITH alias_fields AS (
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
  SELECT DISTINCT ON (play_id) play_id, CAST(user_id AS INTEGER) AS "user", CAST(coalesce(canonical, artist_id) AS INTEGER) AS item, played_at
  FROM play_events LEFT JOIN alias_map ON alias = artist_id
  WHERE play_id IS NOT NULL AND played_at IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND artist_id BETWEEN -2147483648 AND 2147483647
),
marked AS (
  SELECT *, coalesce(played_at - lag(played_at) OVER (PARTITION BY "user" ORDER BY played_at, play_id) > INTERVAL 30 MINUTES, TRUE) AS fresh
  FROM plays
),
numbered AS (
  SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY "user" ORDER BY played_at, play_id ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT "user", min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS plays, count(DISTINCT item) AS artists
FROM numbered GROUP BY "user", session
