-- holdout scores
WITH RECURSIVE -- @clean_chain
-- @mine_chain
hx AS (SELECT hash_watcher_id, history, unnest(history) AS k FROM ho),
m AS (SELECT DISTINCT hash_watcher_id, c FROM (
        SELECT hx.hash_watcher_id, hx.history AS basket, unnest(g.cs) AS c
        FROM hx JOIN ra g ON g.antecedent[1] = hx.k WHERE list_has_all(hx.history, g.antecedent))
      WHERE NOT list_contains(basket, c)),
p AS (SELECT ho.hash_watcher_id, ho.held_out,
             coalesce((SELECT list(m.c) FROM m WHERE m.hash_watcher_id = ho.hash_watcher_id), []::VARCHAR[]) AS prediction FROM ho)
SELECT count(*)::BIGINT AS n_test, coalesce(count_if(len(prediction) > 0), 0)::BIGINT AS n_covered,
       coalesce(count_if(list_contains(prediction, held_out)), 0)::BIGINT AS n_hit,
       coalesce(count_if(len(prediction) > 0) / nullif(count(*), 0), 0.0) AS coverage,
       coalesce(count_if(list_contains(prediction, held_out)) / nullif(count(*), 0), 0.0) AS hit_rate FROM p
