-- the category of each view after that of the view before
WITH RECURSIVE -- @clean_chain
v AS (SELECT DISTINCT v.hash_watcher_id AS u, view_id, watched_at, category_name FROM valid v JOIN clean USING (hash_watcher_id, category_name)),
s AS (SELECT lag(category_name) OVER (PARTITION BY u ORDER BY watched_at, view_id) AS a, category_name AS b FROM v)
SELECT a AS category_name, b AS next_category_name, count(*) AS n_steps, count(*) / sum(count(*)) OVER (PARTITION BY a) AS share
FROM s WHERE a IS NOT NULL GROUP BY a, b
