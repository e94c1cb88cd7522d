-- the most watched unseen videos of each watcher's recommended categories
WITH RECURSIVE -- @clean_chain
-- @mine_chain
m AS (SELECT k.hash_watcher_id, r.consequent[1] AS category_name, max(r.confidence) AS score, max(r.lift) AS best_lift
      FROM kept k, quality r WHERE list_has_all(k.items, r.antecedent) AND NOT list_contains(k.items, r.consequent[1])
      GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hash_watcher_id ORDER BY score DESC, best_lift DESC, category_name) AS rank FROM m),
watched AS (
  SELECT DISTINCT trim(hash_watcher_id, ' ') AS u, video_id FROM watch_log
  WHERE trim(hash_watcher_id, ' ') <> '' AND video_id IS NOT NULL),
popular AS (
  SELECT video_id, title, lower(trim(category_name, ' ')) AS c, count(*) AS n_watchers
  FROM videos JOIN watched USING (video_id) GROUP BY 1, 2, 3),
unseen AS (
  SELECT r.hash_watcher_id, r.rank, r.category_name, p.*, row_number() OVER (
           PARTITION BY r.hash_watcher_id, r.category_name ORDER BY n_watchers DESC, p.video_id) AS k
  FROM ranked r JOIN popular p ON p.c = r.category_name
  LEFT JOIN watched w ON w.u = r.hash_watcher_id AND w.video_id = p.video_id
  WHERE r.rank <= 3 AND w.u IS NULL)
SELECT hash_watcher_id, rank::INTEGER AS category_rank, k::INTEGER AS video_rank, category_name, video_id, title, n_watchers
FROM unseen WHERE k <= 5
