-- Folders whose named parent a path climb will not take, with the first reason.
SELECT f.id AS folder_id, f.parent_folder_id,
       CASE WHEN p.id IS NULL THEN 'parent_missing'
            WHEN p.is_deleted IS DISTINCT FROM false THEN 'parent_deleted'
            ELSE 'parent_not_assignmentgrp' END AS reason
FROM folder f LEFT JOIN folder p ON p.id = f.parent_folder_id
WHERE f.parent_folder_id IS NOT NULL
  AND (p.id IS NULL OR p.is_deleted IS DISTINCT FROM false OR NOT starts_with(p.id, 'assignmentgrp'))
