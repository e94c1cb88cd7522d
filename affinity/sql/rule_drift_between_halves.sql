-- rule drift between halves
WITH RECURSIVE
wl_first AS (SELECT * FROM watch_log WHERE watched_at < '2026-04-16 00:00:00+00'::TIMESTAMPTZ),
wl_second AS (SELECT * FROM watch_log WHERE watched_at >= '2026-04-16 00:00:00+00'::TIMESTAMPTZ),
-- @clean_chain[first]
-- @clean_chain[second]
gb AS (SELECT 'first' AS g, hash_watcher_id AS u, items FROM kept_first
       UNION ALL SELECT 'second' AS g, hash_watcher_id AS u, items FROM kept_second),
-- @group_mine_chain
a AS (SELECT * FROM gq WHERE g = 'first'),
b AS (SELECT * FROM gq WHERE g = 'second')
SELECT coalesce(a.antecedent, b.antecedent) AS antecedent, coalesce(a.consequent, b.consequent) AS consequent,
       a.lift AS lift_first, b.lift AS lift_second, a.confidence AS confidence_first, b.confidence AS confidence_second,
       CASE WHEN a.lift IS NULL THEN 'new' WHEN b.lift IS NULL THEN 'gone' ELSE 'kept' END AS status
FROM a FULL OUTER JOIN b ON a.antecedent = b.antecedent AND a.consequent = b.consequent
