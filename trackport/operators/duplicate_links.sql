-- Link rows stored two or more times.
SELECT origin_id, target_id, liaison_type_name, is_deleted, date_created, count(*) AS n
FROM liaison GROUP BY ALL HAVING count(*) >= 2
