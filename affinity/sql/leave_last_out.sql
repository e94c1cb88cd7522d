-- leave last out
WITH -- @clean_chain
done AS (SELECT 1)
SELECT hash_watcher_id, items[1:len(items) - 1] AS history, items[len(items)] AS held_out FROM test
