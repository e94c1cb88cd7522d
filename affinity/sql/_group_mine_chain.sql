gn AS (SELECT g, count(*)::DOUBLE AS n FROM gb GROUP BY g),
gx AS (SELECT g, u, unnest(items) AS item FROM gb),
gsub AS (
  SELECT g, u, [item] AS items, item AS tail FROM gx
  UNION ALL
  SELECT s.g, s.u, list_append(s.items, x.item), x.item
  FROM gsub s JOIN gx x ON x.g IS NOT DISTINCT FROM s.g AND x.u = s.u AND x.item > s.tail),
gall AS (SELECT g, items, count(*) AS freq FROM gsub GROUP BY g, items),
gits AS (
  SELECT i.g, i.items, i.freq, n.n FROM gall i JOIN gn n ON i.g IS NOT DISTINCT FROM n.g
  WHERE i.freq >= ceil(0.001::DOUBLE * n.n)),
ge AS (SELECT g, items, freq, n, unnest(items) AS c FROM gits WHERE len(items) >= 2),
grules AS (
  SELECT e.g, a.items AS antecedent, [e.c] AS consequent, e.freq::DOUBLE / a.freq AS confidence,
         (e.freq::DOUBLE / a.freq) / (s.freq / e.n) AS lift, e.freq / e.n AS support, e.freq::BIGINT AS support_count
  FROM ge e
  JOIN gits a ON a.g IS NOT DISTINCT FROM e.g AND a.items = list_filter(e.items, lambda i: i <> e.c)
  JOIN gits s ON s.g IS NOT DISTINCT FROM e.g AND s.items = [e.c]
  WHERE e.freq::DOUBLE / a.freq >= 0.10::DOUBLE),
gq AS (SELECT * FROM grules WHERE lift >= 1.2::DOUBLE AND support_count >= 30),
