-- dominant categories
WITH -- @clean_chain
done AS (SELECT 1)
SELECT category_name, n_user::BIGINT AS n_user, share FROM dominant
