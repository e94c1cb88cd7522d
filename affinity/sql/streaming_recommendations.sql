-- streaming recommendations
WITH RECURSIVE -- @clean_chain
-- @mine_chain
fb AS (SELECT hash_watcher_id, list_sort(list(DISTINCT category_name)) AS items FROM valid GROUP BY hash_watcher_id),
kx AS (SELECT hash_watcher_id, items, unnest(items) AS k FROM fb),
m AS (SELECT DISTINCT hash_watcher_id, c FROM (
        SELECT kx.hash_watcher_id, kx.items AS basket, unnest(g.cs) AS c
        FROM kx JOIN qa g ON g.antecedent[1] = kx.k WHERE list_has_all(kx.items, g.antecedent))
      WHERE NOT list_contains(basket, c)),
mm AS (SELECT hash_watcher_id, list_sort(list(c)) AS recs FROM m GROUP BY hash_watcher_id)
SELECT f.hash_watcher_id, f.items, coalesce(mm.recs, []::VARCHAR[]) AS recommendations FROM fb f LEFT JOIN mm USING (hash_watcher_id)
