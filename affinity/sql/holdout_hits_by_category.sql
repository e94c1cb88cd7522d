-- holdout hits by category
WITH RECURSIVE -- @clean_chain
-- @mine_chain
hx AS (SELECT hash_watcher_id, history, unnest(history) AS k FROM ho),
m AS (SELECT DISTINCT hash_watcher_id, c FROM (
        SELECT hx.hash_watcher_id, hx.history AS basket, unnest(g.cs) AS c
        FROM hx JOIN ra g ON g.antecedent[1] = hx.k WHERE list_has_all(hx.history, g.antecedent))
      WHERE NOT list_contains(basket, c)),
mm AS (SELECT hash_watcher_id, list(c) AS p FROM m GROUP BY hash_watcher_id),
p AS (SELECT ho.held_out, coalesce(mm.p, []::VARCHAR[]) AS prediction FROM ho LEFT JOIN mm USING (hash_watcher_id))
SELECT held_out AS category_name, count(*)::BIGINT AS n_test, coalesce(count_if(len(prediction) > 0), 0)::BIGINT AS n_covered,
       coalesce(count_if(list_contains(prediction, held_out)), 0)::BIGINT AS n_hit,
       coalesce(count_if(list_contains(prediction, held_out)), 0) / count(*) AS hit_rate
FROM p GROUP BY held_out
