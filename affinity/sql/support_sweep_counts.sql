-- support sweep counts
WITH RECURSIVE -- @clean_chain
-- @mine_chain
lv AS (SELECT s FROM (VALUES (0.05::DOUBLE), (0.02::DOUBLE), (0.01::DOUBLE), (0.005::DOUBLE), (0.002::DOUBLE),
                             (0.001::DOUBLE), (0.0005::DOUBLE), (0.0001::DOUBLE)) t(s)),
el AS (SELECT items, freq, unnest(items) AS c FROM its3 WHERE len(items) >= 2),
rl AS (
  SELECT e.freq AS support_count
  FROM el e JOIN its3 a ON a.items = list_filter(e.items, lambda i: i <> e.c) JOIN its3 x ON x.items = [e.c]
  WHERE e.freq::DOUBLE / a.freq >= 0.10::DOUBLE)
SELECT lv.s AS min_support,
       (SELECT count(*) FROM its3 WHERE freq >= ceil(lv.s * (SELECT n FROM n_train)))::BIGINT AS n_itemsets,
       (SELECT count(*) FROM rl WHERE support_count >= ceil(lv.s * (SELECT n FROM n_train)))::BIGINT AS n_rules,
       coalesce((SELECT max(len(items)) FROM its3 WHERE freq >= ceil(lv.s * (SELECT n FROM n_train))), 0)::INTEGER AS max_itemset_size
FROM lv
