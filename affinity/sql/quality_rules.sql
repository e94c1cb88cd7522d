-- quality rules
WITH RECURSIVE -- @clean_chain
-- @mine_chain
done AS (SELECT 1)
SELECT antecedent, consequent, confidence, lift, support, support_count, attempt::INTEGER AS attempt FROM quality
