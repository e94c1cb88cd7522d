-- clean pairs incremental append
WITH -- @clean_chain
d AS (SELECT hash_watcher_id, category_name, timezone('UTC', ingested_at)::DATE AS day, view_id FROM valid),
f AS (SELECT hash_watcher_id, category_name, min(day) AS first_day FROM d GROUP BY 1, 2)
SELECT f.hash_watcher_id, f.category_name, f.first_day, min(d.view_id) AS first_view_id
FROM f JOIN d ON d.hash_watcher_id = f.hash_watcher_id AND d.category_name = f.category_name AND d.day = f.first_day
GROUP BY 1, 2, 3
