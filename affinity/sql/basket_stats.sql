-- basket stats
WITH -- @clean_chain
done AS (SELECT 1)
SELECT (SELECT n FROM n_all)::BIGINT AS n_baskets_all, count(*)::BIGINT AS n_baskets,
       ((SELECT n FROM n_all) - count(*))::BIGINT AS n_removed, avg(len(items)) AS mean_basket_size FROM kept
