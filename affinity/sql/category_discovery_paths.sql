-- orders in which watchers discover the categories of their baskets
WITH RECURSIVE -- @clean_chain
seen AS (
  SELECT v.hash_watcher_id AS u, v.category_name AS c, min(watched_at) AS t
  FROM valid v JOIN kept k ON k.hash_watcher_id = v.hash_watcher_id AND list_contains(k.items, v.category_name)
  GROUP BY 1, 2),
followed AS (
  SELECT u, [c] AS path, t FROM seen
  UNION ALL
  SELECT f.u, list_append(f.path, s.c), s.t FROM followed f JOIN seen s ON s.u = f.u AND s.t > f.t),
counted AS (SELECT path, count(*) AS n FROM followed GROUP BY path),
n_kept AS (SELECT count(*)::DOUBLE AS n FROM kept)
SELECT a.path, a.n::BIGINT AS n_watchers, a.n / (SELECT n FROM n_kept) AS support, a.n::DOUBLE / b.n AS confidence
FROM counted a JOIN counted b ON b.path = a.path[1:len(a.path) - 1]
WHERE len(a.path) >= 2 AND a.n >= 30 AND a.n >= ceil(0.001::DOUBLE * (SELECT n FROM n_kept))
