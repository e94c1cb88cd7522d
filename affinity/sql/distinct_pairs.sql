-- distinct pairs
WITH -- @clean_chain
done AS (SELECT 1)
SELECT * FROM pairs
