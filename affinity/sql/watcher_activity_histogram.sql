-- watcher activity histogram
WITH -- @clean_chain
done AS (SELECT 1)
SELECT n_item::BIGINT AS n_item, n_watchers::BIGINT AS n_watchers, c / t AS cumulative_share FROM cum
