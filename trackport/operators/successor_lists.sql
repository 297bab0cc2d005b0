-- Targets of each origin's live dependency links, sorted by code point.
SELECT origin_id AS id, string_agg(target_id, ',' ORDER BY target_id) AS successors
FROM liaison
WHERE liaison_type_name = 'assignmentDependency' AND is_deleted = false
GROUP BY origin_id
