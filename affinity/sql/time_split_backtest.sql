-- rules and popularity of the past against the categories that watchers turned to later
WITH RECURSIVE
wl_first AS (SELECT * FROM watch_log WHERE watched_at < '2026-05-14 00:00:00+00'::TIMESTAMPTZ),
wl_second AS (SELECT * FROM watch_log WHERE watched_at >= '2026-05-14 00:00:00+00'::TIMESTAMPTZ),
-- @clean_chain[first]
-- @clean_chain[second]
gb AS (SELECT 'all' AS g, hash_watcher_id AS u, items FROM kept_first),
-- @group_mine_chain
known AS (SELECT item, count(*) AS n FROM gx GROUP BY item),
later AS (
  SELECT p.hash_watcher_id AS u, list(p.category_name) AS new FROM pairs_second p
  JOIN known ON known.item = p.category_name JOIN gb ON gb.u = p.hash_watcher_id
  WHERE NOT list_contains(gb.items, p.category_name) GROUP BY 1),
by_rule AS (
  SELECT gb.u, r.consequent[1] AS c, max(confidence) AS score, max(lift) AS best FROM gb JOIN later USING (u), gq r
  WHERE list_has_all(gb.items, r.antecedent) AND NOT list_contains(gb.items, r.consequent[1]) GROUP BY 1, 2),
given AS (
  SELECT 'rules' AS method, u, c, row_number() OVER (PARTITION BY u ORDER BY score DESC, best DESC, c) AS k FROM by_rule
  UNION ALL
  SELECT 'popular', gb.u, item, row_number() OVER (PARTITION BY gb.u ORDER BY n DESC, item)
  FROM gb JOIN later USING (u), known WHERE NOT list_contains(gb.items, item)),
hits AS (
  SELECT method, g.u, max(list_contains(new, c)::INTEGER) AS hit FROM given g JOIN later USING (u) WHERE k <= 3 GROUP BY 1, 2),
m AS (SELECT unnest(['rules', 'popular']) AS method),
s AS (
  SELECT m.method, (SELECT count(*) FROM later) AS n_test, count(u) AS n_covered, coalesce(sum(hit), 0)::BIGINT AS n_hit
  FROM m LEFT JOIN hits USING (method) GROUP BY 1)
SELECT method, n_test, n_covered, n_hit, CASE WHEN n_test = 0 THEN 0.0::DOUBLE ELSE n_covered::DOUBLE / n_test END AS coverage,
       CASE WHEN n_test = 0 THEN 0.0::DOUBLE ELSE n_hit::DOUBLE / n_test END AS hit_rate FROM s
