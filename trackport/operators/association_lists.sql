-- Both ends of every live association, each listing the other.
WITH ends AS (
  SELECT origin_id AS id, target_id AS other FROM liaison
  WHERE liaison_type_name = 'Generic' AND is_deleted = false
  UNION ALL
  SELECT target_id, origin_id FROM liaison
  WHERE liaison_type_name = 'Generic' AND is_deleted = false)
SELECT id, string_agg(other, ',' ORDER BY other) AS associations FROM ends GROUP BY id
