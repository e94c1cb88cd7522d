-- baskets without dominant
WITH -- @clean_chain
nd AS (SELECT hash_watcher_id, list_sort(list(category_name)) AS items FROM clean
       WHERE category_name NOT IN (SELECT category_name FROM dominant) GROUP BY hash_watcher_id)
SELECT b.hash_watcher_id, coalesce(nd.items, []::VARCHAR[]) AS items FROM baskets_all b LEFT JOIN nd USING (hash_watcher_id)
