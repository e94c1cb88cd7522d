-- rare categories dropped
WITH -- @clean_chain
done AS (SELECT 1)
SELECT category_name, hash_watcher_id FROM rare_dropped
