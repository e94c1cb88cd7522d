-- activity cutoff
WITH -- @clean_chain
done AS (SELECT 1)
SELECT cutoff FROM cutoff
