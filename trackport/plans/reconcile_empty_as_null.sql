-- Table status and changed rows after reading empty text as NULL on both sides.
SELECT 'article' AS table_name, CASE WHEN ((SELECT count(*) FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("title", '') AS "title", nullif("folder_id", '') AS "folder_id", nullif("created_by_id", '') AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM article) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("title", '') AS "title", nullif("folder_id", '') AS "folder_id", nullif("created_by_id", '') AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM mig_article))) + (SELECT count(*) FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("title", '') AS "title", nullif("folder_id", '') AS "folder_id", nullif("created_by_id", '') AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM mig_article) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("title", '') AS "title", nullif("folder_id", '') AS "folder_id", nullif("created_by_id", '') AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM article)))) > 0 THEN 'changed' ELSE 'unchanged' END AS status, CAST((SELECT count(*) FROM (SELECT id FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("title", '') AS "title", nullif("folder_id", '') AS "folder_id", nullif("created_by_id", '') AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM article) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("title", '') AS "title", nullif("folder_id", '') AS "folder_id", nullif("created_by_id", '') AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM mig_article)) UNION SELECT id FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("title", '') AS "title", nullif("folder_id", '') AS "folder_id", nullif("created_by_id", '') AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM mig_article) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("title", '') AS "title", nullif("folder_id", '') AS "folder_id", nullif("created_by_id", '') AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM article)))) AS BIGINT) AS changed_rows
UNION ALL
SELECT 'assignmentmgr_assignment' AS table_name, CASE WHEN ((SELECT count(*) FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", "priority", nullif("description", '') AS "description", nullif("status", '') AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nullif("planned", '') AS "planned", nullif("accomplishments", '') AS "accomplishments", nullif("issues", '') AS "issues", "required_hours", "include_weekends" FROM assignmentmgr_assignment) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", "priority", nullif("description", '') AS "description", nullif("status", '') AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nullif("planned", '') AS "planned", nullif("accomplishments", '') AS "accomplishments", nullif("issues", '') AS "issues", "required_hours", "include_weekends" FROM mig_assignmentmgr_assignment))) + (SELECT count(*) FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", "priority", nullif("description", '') AS "description", nullif("status", '') AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nullif("planned", '') AS "planned", nullif("accomplishments", '') AS "accomplishments", nullif("issues", '') AS "issues", "required_hours", "include_weekends" FROM mig_assignmentmgr_assignment) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", "priority", nullif("description", '') AS "description", nullif("status", '') AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nullif("planned", '') AS "planned", nullif("accomplishments", '') AS "accomplishments", nullif("issues", '') AS "issues", "required_hours", "include_weekends" FROM assignmentmgr_assignment)))) > 0 THEN 'changed' ELSE 'unchanged' END AS status, CAST((SELECT count(*) FROM (SELECT id FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", "priority", nullif("description", '') AS "description", nullif("status", '') AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nullif("planned", '') AS "planned", nullif("accomplishments", '') AS "accomplishments", nullif("issues", '') AS "issues", "required_hours", "include_weekends" FROM assignmentmgr_assignment) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", "priority", nullif("description", '') AS "description", nullif("status", '') AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nullif("planned", '') AS "planned", nullif("accomplishments", '') AS "accomplishments", nullif("issues", '') AS "issues", "required_hours", "include_weekends" FROM mig_assignmentmgr_assignment)) UNION SELECT id FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", "priority", nullif("description", '') AS "description", nullif("status", '') AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nullif("planned", '') AS "planned", nullif("accomplishments", '') AS "accomplishments", nullif("issues", '') AS "issues", "required_hours", "include_weekends" FROM mig_assignmentmgr_assignment) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", "priority", nullif("description", '') AS "description", nullif("status", '') AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nullif("planned", '') AS "planned", nullif("accomplishments", '') AS "accomplishments", nullif("issues", '') AS "issues", "required_hours", "include_weekends" FROM assignmentmgr_assignment)))) AS BIGINT) AS changed_rows
UNION ALL
SELECT 'folder' AS table_name, CASE WHEN ((SELECT count(*) FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("mission_id", '') AS "mission_id", nullif("parent_folder_id", '') AS "parent_folder_id", nullif("title", '') AS "title", "is_deleted", "date_created" FROM folder) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("mission_id", '') AS "mission_id", nullif("parent_folder_id", '') AS "parent_folder_id", nullif("title", '') AS "title", "is_deleted", "date_created" FROM mig_folder))) + (SELECT count(*) FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("mission_id", '') AS "mission_id", nullif("parent_folder_id", '') AS "parent_folder_id", nullif("title", '') AS "title", "is_deleted", "date_created" FROM mig_folder) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("mission_id", '') AS "mission_id", nullif("parent_folder_id", '') AS "parent_folder_id", nullif("title", '') AS "title", "is_deleted", "date_created" FROM folder)))) > 0 THEN 'changed' ELSE 'unchanged' END AS status, CAST((SELECT count(*) FROM (SELECT id FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("mission_id", '') AS "mission_id", nullif("parent_folder_id", '') AS "parent_folder_id", nullif("title", '') AS "title", "is_deleted", "date_created" FROM folder) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("mission_id", '') AS "mission_id", nullif("parent_folder_id", '') AS "parent_folder_id", nullif("title", '') AS "title", "is_deleted", "date_created" FROM mig_folder)) UNION SELECT id FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("mission_id", '') AS "mission_id", nullif("parent_folder_id", '') AS "parent_folder_id", nullif("title", '') AS "title", "is_deleted", "date_created" FROM mig_folder) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("mission_id", '') AS "mission_id", nullif("parent_folder_id", '') AS "parent_folder_id", nullif("title", '') AS "title", "is_deleted", "date_created" FROM folder)))) AS BIGINT) AS changed_rows
UNION ALL
SELECT 'liaison' AS table_name, CASE WHEN ((SELECT count(*) FROM (SELECT * FROM (SELECT nullif("origin_id", '') AS "origin_id", nullif("target_id", '') AS "target_id", nullif("liaison_type_name", '') AS "liaison_type_name", "is_deleted", "date_created" FROM liaison) EXCEPT ALL SELECT * FROM (SELECT nullif("origin_id", '') AS "origin_id", nullif("target_id", '') AS "target_id", nullif("liaison_type_name", '') AS "liaison_type_name", "is_deleted", "date_created" FROM mig_liaison))) + (SELECT count(*) FROM (SELECT * FROM (SELECT nullif("origin_id", '') AS "origin_id", nullif("target_id", '') AS "target_id", nullif("liaison_type_name", '') AS "liaison_type_name", "is_deleted", "date_created" FROM mig_liaison) EXCEPT ALL SELECT * FROM (SELECT nullif("origin_id", '') AS "origin_id", nullif("target_id", '') AS "target_id", nullif("liaison_type_name", '') AS "liaison_type_name", "is_deleted", "date_created" FROM liaison)))) > 0 THEN 'changed' ELSE 'unchanged' END AS status, CAST((SELECT count(*) FROM (SELECT * FROM (SELECT * FROM (SELECT nullif("origin_id", '') AS "origin_id", nullif("target_id", '') AS "target_id", nullif("liaison_type_name", '') AS "liaison_type_name", "is_deleted", "date_created" FROM liaison) EXCEPT ALL SELECT * FROM (SELECT nullif("origin_id", '') AS "origin_id", nullif("target_id", '') AS "target_id", nullif("liaison_type_name", '') AS "liaison_type_name", "is_deleted", "date_created" FROM mig_liaison)) UNION SELECT * FROM (SELECT * FROM (SELECT nullif("origin_id", '') AS "origin_id", nullif("target_id", '') AS "target_id", nullif("liaison_type_name", '') AS "liaison_type_name", "is_deleted", "date_created" FROM mig_liaison) EXCEPT ALL SELECT * FROM (SELECT nullif("origin_id", '') AS "origin_id", nullif("target_id", '') AS "target_id", nullif("liaison_type_name", '') AS "liaison_type_name", "is_deleted", "date_created" FROM liaison)))) AS BIGINT) AS changed_rows
UNION ALL
SELECT 'liaison_type' AS table_name, 'new' AS status, CAST(0 AS BIGINT) AS changed_rows
UNION ALL
SELECT 'migration_log' AS table_name, 'dropped' AS status, CAST(0 AS BIGINT) AS changed_rows
UNION ALL
SELECT 'user_info' AS table_name, CASE WHEN ((SELECT count(*) FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("username", '') AS "username", nullif("full_name", '') AS "full_name" FROM user_info) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("username", '') AS "username", nullif("full_name", '') AS "full_name" FROM mig_user_info))) + (SELECT count(*) FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("username", '') AS "username", nullif("full_name", '') AS "full_name" FROM mig_user_info) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("username", '') AS "username", nullif("full_name", '') AS "full_name" FROM user_info)))) > 0 THEN 'changed' ELSE 'unchanged' END AS status, CAST((SELECT count(*) FROM (SELECT id FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("username", '') AS "username", nullif("full_name", '') AS "full_name" FROM user_info) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("username", '') AS "username", nullif("full_name", '') AS "full_name" FROM mig_user_info)) UNION SELECT id FROM (SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("username", '') AS "username", nullif("full_name", '') AS "full_name" FROM mig_user_info) EXCEPT ALL SELECT * FROM (SELECT nullif("id", '') AS "id", nullif("username", '') AS "username", nullif("full_name", '') AS "full_name" FROM user_info)))) AS BIGINT) AS changed_rows
