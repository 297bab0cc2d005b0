-- Successor, predecessor and association lists per id, as the batch lists give them.
WITH live AS (SELECT * FROM liaison WHERE is_deleted = false),
e AS (
  SELECT origin_id AS id, 'successors' AS kind, target_id AS other FROM live WHERE liaison_type_name = 'assignmentDependency'
  UNION ALL SELECT target_id, 'predecessors', origin_id FROM live WHERE liaison_type_name = 'assignmentDependency'
  UNION ALL SELECT origin_id, 'associations', target_id FROM live WHERE liaison_type_name = 'Generic'
  UNION ALL SELECT target_id, 'associations', origin_id FROM live WHERE liaison_type_name = 'Generic')
SELECT id, kind, string_agg(other, ',' ORDER BY other) AS list FROM e GROUP BY id, kind
