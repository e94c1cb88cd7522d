-- catalog category baskets
WITH r AS (
  SELECT DISTINCT trim(w.hash_watcher_id, ' ') AS hash_watcher_id, lower(trim(v.category_name, ' ')) AS category_name
  FROM watch_log w JOIN videos v ON w.video_id = v.video_id
  WHERE w.hash_watcher_id IS NOT NULL AND trim(w.hash_watcher_id, ' ') <> '' AND v.category_name IS NOT NULL
    AND lower(trim(v.category_name, ' ')) NOT IN ('true', 'false', 'null', 'none', 'nan', 'undefined', 'unknown', 'n/a', '-', '')
    AND regexp_matches(lower(trim(v.category_name, ' ')), '^[a-z]') AND length(lower(trim(v.category_name, ' '))) >= 3)
SELECT hash_watcher_id, list_sort(list(category_name)) AS items FROM r GROUP BY hash_watcher_id
