-- fallback attempts
WITH RECURSIVE -- @clean_chain
-- @mine_chain
a AS (
  SELECT 1 AS attempt, 0.001::DOUBLE AS min_support, 0.10::DOUBLE AS min_confidence,
         (SELECT count(*) FROM its1) AS n_itemsets, (SELECT count(*) FROM rules1) AS n_rules
  UNION ALL
  SELECT 2, 0.0005::DOUBLE, 0.05::DOUBLE, (SELECT count(*) FROM its2), (SELECT count(*) FROM rules2)
  WHERE (SELECT count(*) FROM rules1) = 0
  UNION ALL
  SELECT 3, 0.0001::DOUBLE, 0.05::DOUBLE, (SELECT count(*) FROM its3), (SELECT count(*) FROM rules3)
  WHERE (SELECT count(*) FROM rules1) = 0 AND (SELECT count(*) FROM rules2) = 0)
SELECT attempt::INTEGER AS attempt, min_support, min_confidence, n_itemsets::BIGINT AS n_itemsets,
       n_rules::BIGINT AS n_rules, attempt = (SELECT max(attempt) FROM a) AS used FROM a
