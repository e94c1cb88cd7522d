-- cross group rules
WITH RECURSIVE -- @clean_chain
-- @mine_chain
cat AS (SELECT lower(trim(category_name, ' ')) AS item, min(group_name) AS grp FROM categories GROUP BY 1),
ax AS (SELECT antecedent, consequent, unnest(antecedent) AS x FROM quality),
ag AS (SELECT ax.antecedent, ax.consequent, count(cat.item) AS matched, count(*) AS n, list(cat.grp) AS grps
       FROM ax LEFT JOIN cat ON cat.item = ax.x GROUP BY ax.antecedent, ax.consequent)
SELECT q.antecedent, q.consequent, q.confidence, q.lift, q.support, q.support_count, c.grp AS consequent_group
FROM quality q JOIN ag ON ag.antecedent = q.antecedent AND ag.consequent = q.consequent
JOIN cat c ON c.item = q.consequent[1]
WHERE ag.matched = ag.n AND NOT list_contains(ag.grps, c.grp)
