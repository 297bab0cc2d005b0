-- Headers whose creator is no known user.
SELECT h.id, h.created_by_id, h.is_deleted,
       EXISTS (SELECT 1 FROM assignmentmgr_assignment a WHERE a.id = h.id) AS is_assignment
FROM article h
WHERE NOT EXISTS (SELECT 1 FROM user_info u WHERE u.id = h.created_by_id)
