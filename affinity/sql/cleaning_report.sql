-- cleaning report
WITH -- @clean_chain
done AS (SELECT 1)
SELECT (SELECT count(*) FROM watch_log)::BIGINT AS n_rows_raw,
       (SELECT count(*) FROM cat_counts)::BIGINT AS n_categories_before,
       (SELECT count(*) FROM cat_counts WHERE n_user >= 50)::BIGINT AS n_categories_after,
       (SELECT cutoff FROM cutoff) AS cutoff,
       (SELECT count(*) FROM outliers)::BIGINT AS n_outlier_watchers,
       (SELECT count(*) FROM clean)::BIGINT AS n_pairs_clean,
       (SELECT count(*) FROM clean) / nullif((SELECT count(*) FROM watch_log), 0) AS retained_fraction
