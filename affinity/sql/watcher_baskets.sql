-- watcher baskets
WITH -- @clean_chain
done AS (SELECT 1)
SELECT * FROM baskets_all
