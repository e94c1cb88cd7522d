-- streaming basket build
WITH -- @clean_chain
done AS (SELECT 1)
SELECT hash_watcher_id, list_sort(list(DISTINCT category_name)) AS items, count(*)::BIGINT AS n_views FROM valid GROUP BY hash_watcher_id
