-- basket table daily upsert
WITH -- @clean_chain
d AS (SELECT hash_watcher_id, category_name, min(timezone('UTC', ingested_at)::DATE) AS first_day FROM valid GROUP BY 1, 2)
SELECT hash_watcher_id, list_sort(list(category_name)) AS items, min(first_day) AS first_day, max(first_day) AS last_changed_day
FROM d GROUP BY hash_watcher_id
