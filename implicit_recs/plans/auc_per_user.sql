-- Per-viewer AUC.
WITH views AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(item_id AS INTEGER) AS item, CAST(view_count AS DOUBLE) AS rating
  FROM view_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND view_count IS NOT NULL AND watch_time IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND item_id BETWEEN -2147483648 AND 2147483647
),
split AS (
  SELECT "user", item, rating, ('0x' || substr(md5(concat_ws(':', 'split', 42, "user", item)), 1, 8))::BIGINT / 4294967296e0 >= 0.9 AS holdout FROM views
),
universe AS (
  SELECT item, CAST(row_number() OVER (ORDER BY item) - 1 AS BIGINT) AS idx FROM (SELECT DISTINCT item FROM views)
),
pos_items AS (SELECT DISTINCT "user", item FROM split WHERE holdout),
pos_count AS (SELECT "user", count(*) AS p FROM pos_items GROUP BY "user"),
n_items AS (SELECT count(*) AS n FROM universe),
attempts AS (SELECT pc."user", pc.p, ni.n, unnest(range(0, ni.n)) AS attempt FROM pos_count pc CROSS JOIN n_items ni),
drawn AS (SELECT "user", p, attempt, ('0x' || substr(md5(concat_ws(':', 'neg', 42, "user", attempt)), 1, 8))::BIGINT % n AS idx FROM attempts),
draws AS (SELECT d."user", d.p, d.attempt, u.item FROM drawn d JOIN universe u ON u.idx = d.idx),
marked AS (
  SELECT d.*, pi.item IS NULL AS accepted
  FROM draws d LEFT JOIN pos_items pi ON pi."user" = d."user" AND pi.item = d.item
),
counted AS (
  SELECT *, sum(CASE WHEN accepted THEN 1 ELSE 0 END) OVER (PARTITION BY "user" ORDER BY attempt ROWS UNBOUNDED PRECEDING) AS k
  FROM marked
),
negatives AS (SELECT "user", CAST(attempt AS BIGINT) AS attempt, item FROM counted WHERE accepted AND k <= p),
pos AS (SELECT "user", ((((('0x' || substr(md5(concat_ws(':', 'user', "user", 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', "user", 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', "user", 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', "user", 3)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 3)), 1, 8))::BIGINT % 33) - 16) / 16e0)) AS s FROM split WHERE holdout),
neg AS (SELECT "user", ((((('0x' || substr(md5(concat_ws(':', 'user', "user", 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 0)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', "user", 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 1)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', "user", 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 2)), 1, 8))::BIGINT % 33) - 16) / 16e0) + (((('0x' || substr(md5(concat_ws(':', 'user', "user", 3)), 1, 8))::BIGINT % 33) - 16) / 16e0) * (((('0x' || substr(md5(concat_ws(':', 'item', item, 3)), 1, 8))::BIGINT % 33) - 16) / 16e0)) AS s FROM negatives),
cmp AS (
  SELECT p."user", CAST(sum(CASE WHEN p.s > n.s THEN 1 ELSE 0 END) AS BIGINT) AS correct, CAST(count(*) AS BIGINT) AS total
  FROM pos p JOIN neg n ON p."user" = n."user" GROUP BY p."user"
),
per_user AS (SELECT "user", correct / total AS auc FROM cmp)
SELECT * FROM per_user
