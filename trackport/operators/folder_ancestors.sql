-- Every folder a path climb reaches, per start folder and level.
WITH RECURSIVE climb(start_id, lvl, node, title) AS (
  SELECT id, 0, id, title FROM folder WHERE is_deleted = false
  UNION ALL
  SELECT c.start_id, c.lvl + 1, p.id, p.title
  FROM climb c JOIN folder cur ON cur.id = c.node JOIN folder p ON p.id = cur.parent_folder_id
  WHERE p.is_deleted = false AND starts_with(p.id, 'assignmentgrp')
)
SELECT start_id, CAST(lvl AS INTEGER) AS level, node AS ancestor_id, title FROM climb
