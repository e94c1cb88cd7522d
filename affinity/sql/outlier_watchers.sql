-- outlier watchers
WITH -- @clean_chain
done AS (SELECT 1)
SELECT hash_watcher_id, n_item::BIGINT AS n_item FROM outliers
