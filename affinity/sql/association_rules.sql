-- association rules
WITH RECURSIVE -- @clean_chain
-- @mine_chain
done AS (SELECT 1)
SELECT * FROM rules1
