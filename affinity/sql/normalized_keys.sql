-- normalized keys
SELECT * REPLACE (trim(hash_watcher_id, ' ') AS hash_watcher_id, lower(trim(category_name, ' ')) AS category_name)
FROM watch_log
