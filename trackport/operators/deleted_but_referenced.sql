-- Live dependency and association links with an end on a deleted item.
WITH gone AS (SELECT DISTINCT id FROM article WHERE is_deleted = true),
flags AS (
  SELECT l.*, l.origin_id IN (SELECT id FROM gone) AS o_d, l.target_id IN (SELECT id FROM gone) AS t_d
  FROM liaison l
  WHERE l.liaison_type_name IN ('assignmentDependency', 'Generic') AND l.is_deleted = false)
SELECT origin_id, target_id, liaison_type_name,
       CASE WHEN o_d AND t_d THEN 'both' WHEN o_d THEN 'origin' ELSE 'target' END AS deleted_end
FROM flags WHERE o_d OR t_d
