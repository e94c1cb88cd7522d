-- distinct pairs with attributes
WITH -- @clean_chain
f AS (SELECT hash_watcher_id, category_name, coalesce(platform, 'Unknown') AS platform, coalesce(operating_system, 'Unknown') AS operating_system FROM valid)
SELECT hash_watcher_id, category_name, min({'p': platform, 'o': operating_system}).p AS platform, min({'p': platform, 'o': operating_system}).o AS operating_system
FROM f GROUP BY hash_watcher_id, category_name
