-- basket size distribution
WITH -- @clean_chain
done AS (SELECT 1)
SELECT len(items)::INTEGER AS basket_size, count(*)::BIGINT AS n_baskets FROM kept GROUP BY 1
