-- invalid row audit
SELECT count_if(hash_watcher_id IS NULL)::BIGINT AS null_watcher,
       count_if(category_name IS NULL)::BIGINT AS null_category,
       count_if(hash_watcher_id IS NOT NULL AND trim(hash_watcher_id, ' ') = '')::BIGINT AS blank_watcher,
       count_if(lower(trim(category_name, ' ')) IN ('true', 'false', 'null', 'none', 'nan', 'undefined', 'unknown', 'n/a', '-', ''))::BIGINT AS placeholder_category,
       count_if(category_name IS NOT NULL AND NOT regexp_matches(lower(trim(category_name, ' ')), '^[a-z]'))::BIGINT AS not_letter_category
FROM watch_log
