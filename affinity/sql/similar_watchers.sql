-- pairs of watchers with largely the same videos
WITH s AS (
  SELECT DISTINCT trim(hash_watcher_id, ' ') AS u, video_id FROM watch_log
  WHERE hash_watcher_id IS NOT NULL AND trim(hash_watcher_id, ' ') <> '' AND video_id IS NOT NULL),
n AS (SELECT u, count(*) AS n FROM s GROUP BY u HAVING count(*) >= 3),
c AS (SELECT a.u AS a, b.u AS b, count(*) AS n_common FROM s a JOIN s b USING (video_id) WHERE a.u < b.u GROUP BY a.u, b.u)
SELECT a AS hash_watcher_id, b AS similar_watcher_id, n_common, n_common / (x.n + y.n - n_common)::DOUBLE AS similarity
FROM c JOIN n x ON x.u = a JOIN n y ON y.u = b
WHERE n_common / (x.n + y.n - n_common)::DOUBLE >= 0.3::DOUBLE
