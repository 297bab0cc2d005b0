-- Live assignee links from known users, the placeholder name blanked.
SELECT l.target_id AS assignment_id,
       CASE WHEN u.full_name = 'nobody' THEN NULL ELSE u.full_name END AS assignee
FROM liaison l JOIN user_info u ON u.id = l.origin_id
WHERE l.liaison_type_name = 'assignmentAssignment' AND l.is_deleted = false
