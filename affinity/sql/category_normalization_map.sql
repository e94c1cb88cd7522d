-- category normalization map
SELECT category_name AS raw_category, lower(trim(category_name, ' ')) AS normalized, count(*)::BIGINT AS n_rows,
       count(DISTINCT CASE WHEN hash_watcher_id IS NOT NULL AND trim(hash_watcher_id, ' ') <> '' THEN trim(hash_watcher_id, ' ') END)::BIGINT AS n_watchers,
       CASE WHEN category_name IS NULL THEN 'null_category'
            WHEN lower(trim(category_name, ' ')) IN ('true', 'false', 'null', 'none', 'nan', 'undefined', 'unknown', 'n/a', '-', '') THEN 'placeholder_category'
            WHEN NOT regexp_matches(lower(trim(category_name, ' ')), '^[a-z]') THEN 'bad_start'
            WHEN length(lower(trim(category_name, ' '))) < 3 THEN 'short_category' END AS reason
FROM watch_log GROUP BY category_name
