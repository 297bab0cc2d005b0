-- Link table by exact type name and deletion flag.
SELECT liaison_type_name, is_deleted, count(*) AS n_rows,
       count(DISTINCT origin_id) AS n_origins, count(DISTINCT target_id) AS n_targets,
       liaison_type_name IN ('assignmentAssignment', 'assignmentDependency', 'Generic') AS used_by_export
FROM liaison GROUP BY liaison_type_name, is_deleted
