x AS (SELECT hash_watcher_id AS u, unnest(items) AS item FROM train),
sub AS (
  SELECT u, [item] AS items, item AS tail FROM x
  UNION ALL
  SELECT s.u, list_append(s.items, x.item), x.item FROM sub s JOIN x ON x.u = s.u AND x.item > s.tail),
all_sets AS (SELECT items, count(*) AS freq FROM sub GROUP BY items),
its1 AS (SELECT items, freq FROM all_sets WHERE freq >= ceil(0.001::DOUBLE * (SELECT n FROM n_train))),
its2 AS (SELECT items, freq FROM all_sets WHERE freq >= ceil(0.0005::DOUBLE * (SELECT n FROM n_train))),
its3 AS (SELECT items, freq FROM all_sets WHERE freq >= ceil(0.0001::DOUBLE * (SELECT n FROM n_train))),
e1 AS (SELECT items, freq, unnest(items) AS c FROM its1 WHERE len(items) >= 2),
e2 AS (SELECT items, freq, unnest(items) AS c FROM its2 WHERE len(items) >= 2),
e3 AS (SELECT items, freq, unnest(items) AS c FROM its3 WHERE len(items) >= 2),
rules1 AS (
  SELECT a.items AS antecedent, [e.c] AS consequent, e.freq::DOUBLE / a.freq AS confidence,
         (e.freq::DOUBLE / a.freq) / (s.freq / (SELECT n FROM n_train)) AS lift,
         e.freq / (SELECT n FROM n_train) AS support, e.freq::BIGINT AS support_count
  FROM e1 e JOIN its1 a ON a.items = list_filter(e.items, lambda i: i <> e.c) JOIN its1 s ON s.items = [e.c]
  WHERE e.freq::DOUBLE / a.freq >= 0.10::DOUBLE),
rules2 AS (
  SELECT a.items AS antecedent, [e.c] AS consequent, e.freq::DOUBLE / a.freq AS confidence,
         (e.freq::DOUBLE / a.freq) / (s.freq / (SELECT n FROM n_train)) AS lift,
         e.freq / (SELECT n FROM n_train) AS support, e.freq::BIGINT AS support_count
  FROM e2 e JOIN its2 a ON a.items = list_filter(e.items, lambda i: i <> e.c) JOIN its2 s ON s.items = [e.c]
  WHERE (SELECT count(*) FROM rules1) = 0 AND e.freq::DOUBLE / a.freq >= 0.05::DOUBLE),
rules3 AS (
  SELECT a.items AS antecedent, [e.c] AS consequent, e.freq::DOUBLE / a.freq AS confidence,
         (e.freq::DOUBLE / a.freq) / (s.freq / (SELECT n FROM n_train)) AS lift,
         e.freq / (SELECT n FROM n_train) AS support, e.freq::BIGINT AS support_count
  FROM e3 e JOIN its3 a ON a.items = list_filter(e.items, lambda i: i <> e.c) JOIN its3 s ON s.items = [e.c]
  WHERE (SELECT count(*) FROM rules1) = 0 AND (SELECT count(*) FROM rules2) = 0
    AND e.freq::DOUBLE / a.freq >= 0.05::DOUBLE),
raw AS (
  SELECT *, 1 AS attempt FROM rules1
  UNION ALL SELECT *, 2 AS attempt FROM rules2
  UNION ALL SELECT *, 3 AS attempt FROM rules3
    WHERE (SELECT count(*) FROM rules2) = 0),
quality AS (SELECT * FROM raw WHERE lift >= 1.2::DOUBLE AND support_count >= 30),
ra AS (SELECT antecedent, list(consequent[1]) AS cs FROM raw GROUP BY antecedent),
qa AS (SELECT antecedent, list(consequent[1]) AS cs FROM quality GROUP BY antecedent),
ho AS (
  SELECT hash_watcher_id, items[1:len(items) - 1] AS history, items[len(items)] AS held_out FROM test),
