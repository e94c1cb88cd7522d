-- rules by plan
WITH RECURSIVE -- @clean_chain
gb AS (SELECT lower(trim(w.plan, ' ')) AS g, k.hash_watcher_id AS u, k.items FROM kept k LEFT JOIN watchers w ON w.hash_watcher_id = k.hash_watcher_id),
-- @group_mine_chain
done AS (SELECT 1)
SELECT g AS plan, antecedent, consequent, confidence, lift, support_count FROM gq
