-- invalid rows quarantine
SELECT *, CASE
    WHEN hash_watcher_id IS NULL THEN 'null_watcher'
    WHEN trim(hash_watcher_id, ' ') = '' THEN 'blank_watcher'
    WHEN category_name IS NULL THEN 'null_category'
    WHEN lower(trim(category_name, ' ')) IN ('true', 'false', 'null', 'none', 'nan', 'undefined', 'unknown', 'n/a', '-', '') THEN 'placeholder_category'
    WHEN NOT regexp_matches(lower(trim(category_name, ' ')), '^[a-z]') THEN 'bad_start'
    WHEN length(lower(trim(category_name, ' '))) < 3 THEN 'short_category' END AS reason
FROM watch_log
WHERE hash_watcher_id IS NULL OR trim(hash_watcher_id, ' ') = '' OR category_name IS NULL
   OR lower(trim(category_name, ' ')) IN ('true', 'false', 'null', 'none', 'nan', 'undefined', 'unknown', 'n/a', '-', '')
   OR NOT regexp_matches(lower(trim(category_name, ' ')), '^[a-z]') OR length(lower(trim(category_name, ' '))) < 3
