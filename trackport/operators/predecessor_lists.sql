-- Origins of each target's live dependency links, sorted by code point.
SELECT target_id AS id, string_agg(origin_id, ',' ORDER BY origin_id) AS predecessors
FROM liaison
WHERE liaison_type_name = 'assignmentDependency' AND is_deleted = false
GROUP BY target_id
