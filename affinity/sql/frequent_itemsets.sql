-- frequent itemsets
WITH RECURSIVE -- @clean_chain
-- @mine_chain
done AS (SELECT 1)
SELECT items, freq::BIGINT AS freq FROM its1
