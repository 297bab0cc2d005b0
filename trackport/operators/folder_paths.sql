-- Display path of every folder: climbable ancestors' titles, highest first.
WITH RECURSIVE climb(start_id, lvl, node, title) AS (
  SELECT id, 0, id, title FROM folder WHERE is_deleted = false
  UNION ALL
  SELECT c.start_id, c.lvl + 1, p.id, p.title
  FROM climb c JOIN folder cur ON cur.id = c.node JOIN folder p ON p.id = cur.parent_folder_id
  WHERE p.is_deleted = false AND starts_with(p.id, 'assignmentgrp')
)
SELECT f.id AS folder_id,
       (SELECT string_agg(c.title, ' > ' ORDER BY c.lvl DESC) FROM climb c WHERE c.start_id = f.id) AS path,
       CAST((SELECT count(*) FROM climb c WHERE c.start_id = f.id) AS INTEGER) AS depth
FROM folder f
