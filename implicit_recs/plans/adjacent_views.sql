-- Each view with the viewer's previous view by event time.
WITH records AS (SELECT DISTINCT ON (view_id) user_id, view_id, item_id, viewed_at FROM view_log ORDER BY view_id),
seq AS (SELECT user_id AS "user", view_id, item_id AS item, lag(view_id) OVER w AS prev_view_id, lag(item_id) OVER w AS prev_item, row_number() OVER w AS rn FROM records WINDOW w AS (PARTITION BY user_id ORDER BY viewed_at, view_id))
SELECT "user", view_id, item, prev_view_id, prev_item FROM seq WHERE rn > 1
