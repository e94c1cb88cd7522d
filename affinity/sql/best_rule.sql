-- best rule
WITH RECURSIVE -- @clean_chain
-- @mine_chain
done AS (SELECT 1)
SELECT antecedent, consequent, confidence, lift, support, support_count FROM quality
ORDER BY lift DESC, confidence DESC, support_count DESC, array_to_string(antecedent, ', '), array_to_string(consequent, ', ') LIMIT 1
