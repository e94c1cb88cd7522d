-- late row report
SELECT timezone('UTC', watched_at)::DATE AS watch_day, count(*)::BIGINT AS n_rows,
       count_if(epoch_us(ingested_at) - epoch_us(watched_at) > 3600000000)::BIGINT AS n_late,
       floor(max(epoch_us(ingested_at) - epoch_us(watched_at)) / 1000000)::BIGINT AS max_lag_seconds,
       count_if(epoch_us(ingested_at) - epoch_us(watched_at) > 3600000000) / count(*) AS late_share
FROM watch_log GROUP BY 1
