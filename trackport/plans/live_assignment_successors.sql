-- Each exportable assignment with its title, description, creation time and successors.
WITH succ AS (SELECT origin_id AS id, string_agg(target_id, ',' ORDER BY target_id) AS l FROM liaison
              WHERE liaison_type_name = 'assignmentDependency' AND is_deleted = false GROUP BY origin_id)
SELECT a.id, h.title,
       CASE WHEN regexp_matches(a.description, '[^ ]') THEN a.description ELSE h.title END AS description,
       strftime(a.estimation_start, '%m/%d/%Y %I:%M:%S') AS created_date,
       succ.l AS successors
FROM assignmentmgr_assignment a
JOIN article h ON h.id = a.id AND h.is_deleted = false
JOIN folder f ON f.id = h.folder_id
JOIN user_info u ON u.id = h.created_by_id
LEFT JOIN succ ON succ.id = a.id
