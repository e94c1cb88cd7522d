-- streaming view dedupe
SELECT DISTINCT * FROM watch_log
