-- rules by platform
WITH RECURSIVE -- @clean_chain
fp AS (SELECT DISTINCT v.hash_watcher_id, v.category_name, coalesce(v.platform, 'Unknown') AS platform
       FROM valid v JOIN clean c ON c.hash_watcher_id = v.hash_watcher_id AND c.category_name = v.category_name),
gb AS (SELECT platform AS g, hash_watcher_id AS u, list_sort(list(category_name)) AS items FROM fp
       GROUP BY platform, hash_watcher_id HAVING count(*) >= 2),
-- @group_mine_chain
done AS (SELECT 1)
SELECT g AS platform, antecedent, consequent, confidence, lift, support_count FROM gq
