-- dominant categories reference share
WITH -- @clean_chain
done AS (SELECT 1)
SELECT category_name, n_user::BIGINT AS n_user, n_user / (SELECT n FROM n_all) AS share
FROM cat_counts WHERE (SELECT n FROM n_all) > 0 AND n_user / (SELECT n FROM n_all) > 0.70::DOUBLE
