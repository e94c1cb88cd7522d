-- baskets to ranked rules
WITH RECURSIVE -- @clean_chain
-- @mine_chain
t AS (SELECT * FROM quality ORDER BY lift DESC, confidence DESC, support_count DESC,
      array_to_string(antecedent, ', '), array_to_string(consequent, ', ') LIMIT 10)
SELECT row_number() OVER (ORDER BY lift DESC, confidence DESC, support_count DESC,
       array_to_string(antecedent, ', '), array_to_string(consequent, ', '))::INTEGER AS rank,
       array_to_string(antecedent, ', ') AS antecedent_text, consequent[1] AS consequent_text,
       confidence, lift, support_count FROM t
