-- category pair lift
WITH -- @clean_chain
tx AS (SELECT hash_watcher_id AS u, unnest(items) AS item FROM train),
ab AS (SELECT a.item AS category_a, b.item AS category_b, count(*) AS n_ab FROM tx a JOIN tx b ON a.u = b.u AND a.item < b.item GROUP BY 1, 2),
one AS (SELECT item, count(*) AS n FROM tx GROUP BY item)
SELECT category_a, category_b, n_ab::BIGINT AS n_ab, x.n::BIGINT AS n_a, y.n::BIGINT AS n_b,
       n_ab / (SELECT n FROM n_train) AS support, n_ab / x.n AS confidence_ab, n_ab / y.n AS confidence_ba,
       n_ab::DOUBLE * (SELECT n FROM n_train) / (x.n::DOUBLE * y.n::DOUBLE) AS lift
FROM ab JOIN one x ON x.item = category_a JOIN one y ON y.item = category_b
