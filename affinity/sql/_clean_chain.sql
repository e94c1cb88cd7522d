valid AS (
  SELECT * REPLACE (trim(hash_watcher_id, ' ') AS hash_watcher_id,
                    lower(trim(category_name, ' ')) AS category_name)
  FROM watch_log
  WHERE hash_watcher_id IS NOT NULL AND trim(hash_watcher_id, ' ') <> ''
    AND category_name IS NOT NULL
    AND lower(trim(category_name, ' ')) NOT IN ('true', 'false', 'null', 'none', 'nan', 'undefined', 'unknown', 'n/a', '-', '')
    AND regexp_matches(lower(trim(category_name, ' ')), '^[a-z]')
    AND length(lower(trim(category_name, ' '))) >= 3),
pairs AS (SELECT DISTINCT hash_watcher_id, category_name FROM valid),
cat_counts AS (SELECT category_name, count(*) AS n_user FROM pairs GROUP BY category_name),
rare_dropped AS (
  SELECT p.hash_watcher_id, p.category_name FROM pairs p JOIN cat_counts c USING (category_name)
  WHERE c.n_user >= 50),
user_counts AS (SELECT hash_watcher_id, count(*) AS n_item FROM rare_dropped GROUP BY hash_watcher_id),
hist AS (SELECT n_item, count(*) AS n_watchers FROM user_counts GROUP BY n_item),
cum AS (
  SELECT n_item, n_watchers, sum(n_watchers) OVER (ORDER BY n_item) AS c, sum(n_watchers) OVER () AS t
  FROM hist),
cutoff AS (SELECT min(n_item)::BIGINT AS cutoff FROM cum WHERE c >= 0.99 * t),
outliers AS (SELECT u.hash_watcher_id, u.n_item FROM user_counts u, cutoff WHERE u.n_item > cutoff.cutoff),
clean AS (
  SELECT r.hash_watcher_id, r.category_name FROM rare_dropped r
  WHERE r.hash_watcher_id NOT IN (SELECT hash_watcher_id FROM outliers)),
baskets_all AS (SELECT hash_watcher_id, list_sort(list(category_name)) AS items FROM clean GROUP BY hash_watcher_id),
n_all AS (SELECT count(*) AS n FROM baskets_all),
dominant AS (
  SELECT category_name, count(*) AS n_user, count(*) / (SELECT n FROM n_all) AS share
  FROM clean GROUP BY category_name
  HAVING count(*) / (SELECT n FROM n_all) > 0.70::DOUBLE),
kept AS (
  SELECT hash_watcher_id, list_sort(list(category_name)) AS items FROM clean
  WHERE category_name NOT IN (SELECT category_name FROM dominant)
  GROUP BY hash_watcher_id HAVING count(*) >= 2),
split AS (
  SELECT hash_watcher_id, items,
         CASE WHEN ('0x' || substr(md5('42:' || hash_watcher_id), 1, 8))::BIGINT % 10000 < 8000
              THEN 'train' ELSE 'test' END AS split
  FROM kept),
train AS (SELECT hash_watcher_id, items FROM split WHERE split = 'train'),
test AS (SELECT hash_watcher_id, items FROM split WHERE split = 'test'),
n_train AS (SELECT count(*)::DOUBLE AS n FROM train),
