-- order brand rules
WITH RECURSIVE ob AS (
  SELECT DISTINCT l.l_orderkey AS u, lower(trim(p.p_brand, ' ')) AS item
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey WHERE p.p_brand IS NOT NULL),
gb AS (SELECT 1 AS g, u, list_sort(list(item)) AS items FROM ob GROUP BY u HAVING count(*) >= 2),
-- @group_mine_chain
done AS (SELECT 1)
SELECT antecedent, consequent, confidence, lift, support, support_count FROM grules
