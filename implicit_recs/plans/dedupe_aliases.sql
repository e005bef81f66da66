-- Last strict alias line per alias.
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
)
SELECT * FROM alias_map
