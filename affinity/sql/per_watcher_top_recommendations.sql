-- per watcher top recommendations
WITH RECURSIVE -- @clean_chain
-- @mine_chain
m AS (SELECT k.hash_watcher_id, r.consequent[1] AS category_name, max(r.confidence) AS score, max(r.lift) AS best_lift
      FROM kept k, quality r WHERE list_has_all(k.items, r.antecedent) AND NOT list_contains(k.items, r.consequent[1])
      GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hash_watcher_id ORDER BY score DESC, best_lift DESC, category_name) AS rank FROM m)
SELECT hash_watcher_id, rank::INTEGER AS rank, category_name, score, best_lift FROM ranked WHERE rank <= 3
