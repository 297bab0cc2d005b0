-- Assignments the export leaves out, with the first reason.
SELECT a.id AS assignment_id, f.mission_id,
       CASE WHEN h.id IS NULL THEN 'no_header'
            WHEN h.is_deleted THEN 'deleted'
            WHEN h.is_deleted IS NULL THEN 'deleted_unknown'
            WHEN f.id IS NULL THEN 'no_folder'
            ELSE 'no_creator' END AS reason
FROM assignmentmgr_assignment a
LEFT JOIN article h ON h.id = a.id
LEFT JOIN folder f ON f.id = h.folder_id
LEFT JOIN user_info u ON u.id = h.created_by_id
WHERE h.id IS NULL OR h.is_deleted IS DISTINCT FROM false OR f.id IS NULL OR u.id IS NULL
