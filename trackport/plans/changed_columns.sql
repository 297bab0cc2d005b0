-- Columns that differ for ids with exactly one row on each side.
SELECT 'assignmentmgr_assignment' AS table_name, a.id AS key, unnest(list_filter([CASE WHEN a."id" IS DISTINCT FROM b."id" THEN 'id' END, CASE WHEN a."priority" IS DISTINCT FROM b."priority" THEN 'priority' END, CASE WHEN a."description" IS DISTINCT FROM b."description" THEN 'description' END, CASE WHEN a."status" IS DISTINCT FROM b."status" THEN 'status' END, CASE WHEN a."start_date" IS DISTINCT FROM b."start_date" THEN 'start_date' END, CASE WHEN a."end_date" IS DISTINCT FROM b."end_date" THEN 'end_date' END, CASE WHEN a."percent_complete" IS DISTINCT FROM b."percent_complete" THEN 'percent_complete' END, CASE WHEN a."estimated_hours" IS DISTINCT FROM b."estimated_hours" THEN 'estimated_hours' END, CASE WHEN a."estimation_start" IS DISTINCT FROM b."estimation_start" THEN 'estimation_start' END, CASE WHEN a."planned" IS DISTINCT FROM b."planned" THEN 'planned' END, CASE WHEN a."accomplishments" IS DISTINCT FROM b."accomplishments" THEN 'accomplishments' END, CASE WHEN a."issues" IS DISTINCT FROM b."issues" THEN 'issues' END, CASE WHEN a."required_hours" IS DISTINCT FROM b."required_hours" THEN 'required_hours' END, CASE WHEN a."include_weekends" IS DISTINCT FROM b."include_weekends" THEN 'include_weekends' END], lambda x: x IS NOT NULL)) AS column_name
FROM (SELECT * FROM assignmentmgr_assignment WHERE id IN (SELECT id FROM assignmentmgr_assignment GROUP BY id HAVING count(*) = 1)) a
JOIN (SELECT * FROM mig_assignmentmgr_assignment WHERE id IN (SELECT id FROM mig_assignmentmgr_assignment GROUP BY id HAVING count(*) = 1)) b ON a.id = b.id
UNION ALL
SELECT 'article' AS table_name, a.id AS key, unnest(list_filter([CASE WHEN a."id" IS DISTINCT FROM b."id" THEN 'id' END, CASE WHEN a."title" IS DISTINCT FROM b."title" THEN 'title' END, CASE WHEN a."folder_id" IS DISTINCT FROM b."folder_id" THEN 'folder_id' END, CASE WHEN a."created_by_id" IS DISTINCT FROM b."created_by_id" THEN 'created_by_id' END, CASE WHEN a."is_deleted" IS DISTINCT FROM b."is_deleted" THEN 'is_deleted' END, CASE WHEN a."date_created" IS DISTINCT FROM b."date_created" THEN 'date_created' END, CASE WHEN a."date_last_modified" IS DISTINCT FROM b."date_last_modified" THEN 'date_last_modified' END], lambda x: x IS NOT NULL)) AS column_name
FROM (SELECT * FROM article WHERE id IN (SELECT id FROM article GROUP BY id HAVING count(*) = 1)) a
JOIN (SELECT * FROM mig_article WHERE id IN (SELECT id FROM mig_article GROUP BY id HAVING count(*) = 1)) b ON a.id = b.id
UNION ALL
SELECT 'folder' AS table_name, a.id AS key, unnest(list_filter([CASE WHEN a."id" IS DISTINCT FROM b."id" THEN 'id' END, CASE WHEN a."mission_id" IS DISTINCT FROM b."mission_id" THEN 'mission_id' END, CASE WHEN a."parent_folder_id" IS DISTINCT FROM b."parent_folder_id" THEN 'parent_folder_id' END, CASE WHEN a."title" IS DISTINCT FROM b."title" THEN 'title' END, CASE WHEN a."is_deleted" IS DISTINCT FROM b."is_deleted" THEN 'is_deleted' END, CASE WHEN a."date_created" IS DISTINCT FROM b."date_created" THEN 'date_created' END], lambda x: x IS NOT NULL)) AS column_name
FROM (SELECT * FROM folder WHERE id IN (SELECT id FROM folder GROUP BY id HAVING count(*) = 1)) a
JOIN (SELECT * FROM mig_folder WHERE id IN (SELECT id FROM mig_folder GROUP BY id HAVING count(*) = 1)) b ON a.id = b.id
UNION ALL
SELECT 'user_info' AS table_name, a.id AS key, unnest(list_filter([CASE WHEN a."id" IS DISTINCT FROM b."id" THEN 'id' END, CASE WHEN a."username" IS DISTINCT FROM b."username" THEN 'username' END, CASE WHEN a."full_name" IS DISTINCT FROM b."full_name" THEN 'full_name' END], lambda x: x IS NOT NULL)) AS column_name
FROM (SELECT * FROM user_info WHERE id IN (SELECT id FROM user_info GROUP BY id HAVING count(*) = 1)) a
JOIN (SELECT * FROM mig_user_info WHERE id IN (SELECT id FROM mig_user_info GROUP BY id HAVING count(*) = 1)) b ON a.id = b.id
