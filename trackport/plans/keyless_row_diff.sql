-- Distinct link rows whose occurrence counts differ before and after the migration.
WITH a AS (SELECT origin_id, target_id, liaison_type_name, is_deleted, date_created, count(*) AS c FROM liaison GROUP BY ALL),
b AS (SELECT origin_id, target_id, liaison_type_name, is_deleted, date_created, count(*) AS c FROM mig_liaison GROUP BY ALL)
SELECT coalesce(a.origin_id, b.origin_id) AS origin_id, coalesce(a.target_id, b.target_id) AS target_id,
       coalesce(a.liaison_type_name, b.liaison_type_name) AS liaison_type_name,
       CASE WHEN a.c IS NOT NULL THEN a.is_deleted ELSE b.is_deleted END AS is_deleted,
       coalesce(a.date_created, b.date_created) AS date_created,
       coalesce(a.c, 0) AS pre_count, coalesce(b.c, 0) AS post_count
FROM a FULL JOIN b
  ON a.origin_id IS NOT DISTINCT FROM b.origin_id AND a.target_id IS NOT DISTINCT FROM b.target_id
 AND a.liaison_type_name IS NOT DISTINCT FROM b.liaison_type_name AND a.is_deleted IS NOT DISTINCT FROM b.is_deleted
 AND a.date_created IS NOT DISTINCT FROM b.date_created
WHERE coalesce(a.c, 0) <> coalesce(b.c, 0)
