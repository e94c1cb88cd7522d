-- clean pairs table
WITH -- @clean_chain
done AS (SELECT 1)
SELECT hash_watcher_id, category_name FROM clean
