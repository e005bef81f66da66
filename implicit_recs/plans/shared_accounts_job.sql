-- Divergence of every account from its whole log, and accounts far below the median.
WITH views AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(item_id AS INTEGER) AS item, CAST(view_count AS DOUBLE) AS rating
  FROM view_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND view_count IS NOT NULL AND watch_time IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND item_id BETWEEN -2147483648 AND 2147483647
),
plays AS (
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
logs AS (
  SELECT 'play' AS log, "user", coalesce(canonical, item) AS item FROM plays LEFT JOIN alias_map ON alias = item
  UNION ALL
  SELECT 'view', "user", item FROM views
),
pairs AS (
  SELECT DISTINCT log, "user", item,
         count(*) OVER (PARTITION BY log, "user", item) AS n,
         count(*) OVER (PARTITION BY log, "user") AS n_rows,
         count(*) OVER (PARTITION BY log, item) / CAST(count(*) OVER (PARTITION BY log) AS DOUBLE) AS q
  FROM logs
),
accounts AS (
  SELECT log, "user", any_value(n_rows) AS n_rows, sum(n / CAST(n_rows AS DOUBLE) * ln(n / CAST(n_rows AS DOUBLE) / q)) AS divergence
  FROM pairs GROUP BY log, "user"
),
middles AS (SELECT log, median(divergence) AS m FROM accounts GROUP BY log),
spreads AS (SELECT log, any_value(m) AS m, median(abs(divergence - m)) AS d FROM accounts JOIN middles USING (log) GROUP BY log)
SELECT log, "user", n_rows, divergence, divergence < m - 3 * 1.4826 * d AS shared FROM accounts JOIN spreads USING (log)
