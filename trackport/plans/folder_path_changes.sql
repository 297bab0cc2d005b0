-- Folders whose display path differs between the folder table and its migrated copy.
WITH RECURSIVE climb_folder(start_id, lvl, node, title) AS (
  SELECT id, 0, id, title FROM folder WHERE is_deleted = false
  UNION ALL
  SELECT c.start_id, c.lvl + 1, p.id, p.title
  FROM climb_folder c JOIN folder cur ON cur.id = c.node JOIN folder p ON p.id = cur.parent_folder_id
  WHERE p.is_deleted = false AND starts_with(p.id, 'assignmentgrp')),
climb_mig_folder(start_id, lvl, node, title) AS (
  SELECT id, 0, id, title FROM mig_folder WHERE is_deleted = false
  UNION ALL
  SELECT c.start_id, c.lvl + 1, p.id, p.title
  FROM climb_mig_folder c JOIN mig_folder cur ON cur.id = c.node JOIN mig_folder p ON p.id = cur.parent_folder_id
  WHERE p.is_deleted = false AND starts_with(p.id, 'assignmentgrp')),
a AS (SELECT f.id AS folder_id, (SELECT string_agg(c.title, ' > ' ORDER BY c.lvl DESC) FROM climb_folder c WHERE c.start_id = f.id) AS path FROM folder f),
b AS (SELECT f.id AS folder_id, (SELECT string_agg(c.title, ' > ' ORDER BY c.lvl DESC) FROM climb_mig_folder c WHERE c.start_id = f.id) AS path FROM mig_folder f)
SELECT coalesce(a.folder_id, b.folder_id) AS folder_id, a.path AS pre_path, b.path AS post_path,
       CASE WHEN a.folder_id IS NULL THEN 'added' WHEN b.folder_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL JOIN b ON a.folder_id = b.folder_id
WHERE a.folder_id IS NULL OR b.folder_id IS NULL OR a.path IS DISTINCT FROM b.path
