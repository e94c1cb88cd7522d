-- recommendations quality rules
WITH RECURSIVE -- @clean_chain
-- @mine_chain
hx AS (SELECT hash_watcher_id, history, unnest(history) AS k FROM ho),
m AS (SELECT DISTINCT hash_watcher_id, c FROM (
        SELECT hx.hash_watcher_id, hx.history AS basket, unnest(g.cs) AS c
        FROM hx JOIN qa g ON g.antecedent[1] = hx.k WHERE list_has_all(hx.history, g.antecedent))
      WHERE NOT list_contains(basket, c))
SELECT ho.hash_watcher_id, ho.history, ho.held_out,
       coalesce((SELECT list_sort(list(m.c)) FROM m WHERE m.hash_watcher_id = ho.hash_watcher_id), []::VARCHAR[]) AS prediction
FROM ho
