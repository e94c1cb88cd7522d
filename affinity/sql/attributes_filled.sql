-- attributes filled
WITH -- @clean_chain
done AS (SELECT 1)
SELECT * REPLACE (coalesce(platform, 'Unknown') AS platform, coalesce(operating_system, 'Unknown') AS operating_system) FROM valid
