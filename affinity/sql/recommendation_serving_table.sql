-- recommendation serving table
WITH RECURSIVE -- @clean_chain
-- @mine_chain
kx AS (SELECT hash_watcher_id, items, unnest(items) AS k FROM kept),
m AS (SELECT DISTINCT hash_watcher_id, c FROM (
        SELECT kx.hash_watcher_id, kx.items AS basket, unnest(g.cs) AS c
        FROM kx JOIN ra g ON g.antecedent[1] = kx.k WHERE list_has_all(kx.items, g.antecedent))
      WHERE NOT list_contains(basket, c)),
mm AS (SELECT hash_watcher_id, list_sort(list(c)) AS recs FROM m GROUP BY hash_watcher_id)
SELECT k.hash_watcher_id, k.items, coalesce(mm.recs, []::VARCHAR[]) AS recommendations FROM kept k LEFT JOIN mm USING (hash_watcher_id)
