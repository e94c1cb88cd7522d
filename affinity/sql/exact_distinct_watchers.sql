-- exact distinct watchers
SELECT count(DISTINCT hash_watcher_id)::BIGINT AS n_raw,
       count(DISTINCT CASE WHEN trim(hash_watcher_id, ' ') <> '' THEN trim(hash_watcher_id, ' ') END)::BIGINT AS n_trimmed,
       count(DISTINCT CASE WHEN trim(hash_watcher_id, ' ') <> '' THEN lower(trim(hash_watcher_id, ' ')) END)::BIGINT AS n_folded
FROM watch_log
