-- accounts with several views running at once
WITH v AS (
  SELECT DISTINCT trim(hash_watcher_id, ' ') AS u, view_id, epoch_us(watched_at) AS s, watch_seconds::BIGINT * 1000000 AS d
  FROM watch_log
  WHERE hash_watcher_id IS NOT NULL AND trim(hash_watcher_id, ' ') <> '' AND watch_seconds BETWEEN 1 AND 86400),
m AS (SELECT u, s AS t FROM v UNION SELECT u, s + d FROM v),
n AS (SELECT m.u, m.t, count(v.u) AS streams FROM m LEFT JOIN v ON v.u = m.u AND v.s <= m.t AND m.t < v.s + v.d GROUP BY m.u, m.t),
g AS (SELECT *, lead(t) OVER (PARTITION BY u ORDER BY t) - t AS lasts FROM n)
SELECT u AS hash_watcher_id, max(streams)::BIGINT AS peak_streams, make_timestamptz(arg_max(t, (streams, -t))) AS peak_at,
       sum(lasts) FILTER (streams >= 2) / 1e6::DOUBLE AS overlap_seconds
FROM g GROUP BY u HAVING max(streams) >= 2
