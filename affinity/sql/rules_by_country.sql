-- rules by country
WITH RECURSIVE -- @clean_chain
gb AS (SELECT w.country AS g, k.hash_watcher_id AS u, k.items FROM kept k LEFT JOIN watchers w ON w.hash_watcher_id = k.hash_watcher_id),
-- @group_mine_chain
done AS (SELECT 1)
SELECT g AS country, antecedent, consequent, confidence, lift, support_count FROM gq
