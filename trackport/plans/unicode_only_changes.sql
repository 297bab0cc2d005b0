-- Changed ids whose rows match once all text is NFC-normalised.
(SELECT 'assignmentmgr_assignment' AS table_name, id AS key FROM (SELECT * FROM assignmentmgr_assignment EXCEPT ALL SELECT * FROM mig_assignmentmgr_assignment) WHERE id IN (SELECT id FROM mig_assignmentmgr_assignment)
UNION
SELECT 'assignmentmgr_assignment', id FROM (SELECT * FROM mig_assignmentmgr_assignment EXCEPT ALL SELECT * FROM assignmentmgr_assignment) WHERE id IN (SELECT id FROM assignmentmgr_assignment)
EXCEPT
SELECT 'assignmentmgr_assignment', id FROM (SELECT * FROM (SELECT nfc_normalize("id") AS "id", "priority", nfc_normalize("description") AS "description", nfc_normalize("status") AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nfc_normalize("planned") AS "planned", nfc_normalize("accomplishments") AS "accomplishments", nfc_normalize("issues") AS "issues", "required_hours", "include_weekends" FROM assignmentmgr_assignment) EXCEPT ALL SELECT * FROM (SELECT nfc_normalize("id") AS "id", "priority", nfc_normalize("description") AS "description", nfc_normalize("status") AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nfc_normalize("planned") AS "planned", nfc_normalize("accomplishments") AS "accomplishments", nfc_normalize("issues") AS "issues", "required_hours", "include_weekends" FROM mig_assignmentmgr_assignment))
EXCEPT
SELECT 'assignmentmgr_assignment', id FROM (SELECT * FROM (SELECT nfc_normalize("id") AS "id", "priority", nfc_normalize("description") AS "description", nfc_normalize("status") AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nfc_normalize("planned") AS "planned", nfc_normalize("accomplishments") AS "accomplishments", nfc_normalize("issues") AS "issues", "required_hours", "include_weekends" FROM mig_assignmentmgr_assignment) EXCEPT ALL SELECT * FROM (SELECT nfc_normalize("id") AS "id", "priority", nfc_normalize("description") AS "description", nfc_normalize("status") AS "status", "start_date", "end_date", "percent_complete", "estimated_hours", "estimation_start", nfc_normalize("planned") AS "planned", nfc_normalize("accomplishments") AS "accomplishments", nfc_normalize("issues") AS "issues", "required_hours", "include_weekends" FROM assignmentmgr_assignment)))
UNION ALL
(SELECT 'article' AS table_name, id AS key FROM (SELECT * FROM article EXCEPT ALL SELECT * FROM mig_article) WHERE id IN (SELECT id FROM mig_article)
UNION
SELECT 'article', id FROM (SELECT * FROM mig_article EXCEPT ALL SELECT * FROM article) WHERE id IN (SELECT id FROM article)
EXCEPT
SELECT 'article', id FROM (SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("title") AS "title", nfc_normalize("folder_id") AS "folder_id", nfc_normalize("created_by_id") AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM article) EXCEPT ALL SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("title") AS "title", nfc_normalize("folder_id") AS "folder_id", nfc_normalize("created_by_id") AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM mig_article))
EXCEPT
SELECT 'article', id FROM (SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("title") AS "title", nfc_normalize("folder_id") AS "folder_id", nfc_normalize("created_by_id") AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM mig_article) EXCEPT ALL SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("title") AS "title", nfc_normalize("folder_id") AS "folder_id", nfc_normalize("created_by_id") AS "created_by_id", "is_deleted", "date_created", "date_last_modified" FROM article)))
UNION ALL
(SELECT 'folder' AS table_name, id AS key FROM (SELECT * FROM folder EXCEPT ALL SELECT * FROM mig_folder) WHERE id IN (SELECT id FROM mig_folder)
UNION
SELECT 'folder', id FROM (SELECT * FROM mig_folder EXCEPT ALL SELECT * FROM folder) WHERE id IN (SELECT id FROM folder)
EXCEPT
SELECT 'folder', id FROM (SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("mission_id") AS "mission_id", nfc_normalize("parent_folder_id") AS "parent_folder_id", nfc_normalize("title") AS "title", "is_deleted", "date_created" FROM folder) EXCEPT ALL SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("mission_id") AS "mission_id", nfc_normalize("parent_folder_id") AS "parent_folder_id", nfc_normalize("title") AS "title", "is_deleted", "date_created" FROM mig_folder))
EXCEPT
SELECT 'folder', id FROM (SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("mission_id") AS "mission_id", nfc_normalize("parent_folder_id") AS "parent_folder_id", nfc_normalize("title") AS "title", "is_deleted", "date_created" FROM mig_folder) EXCEPT ALL SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("mission_id") AS "mission_id", nfc_normalize("parent_folder_id") AS "parent_folder_id", nfc_normalize("title") AS "title", "is_deleted", "date_created" FROM folder)))
UNION ALL
(SELECT 'user_info' AS table_name, id AS key FROM (SELECT * FROM user_info EXCEPT ALL SELECT * FROM mig_user_info) WHERE id IN (SELECT id FROM mig_user_info)
UNION
SELECT 'user_info', id FROM (SELECT * FROM mig_user_info EXCEPT ALL SELECT * FROM user_info) WHERE id IN (SELECT id FROM user_info)
EXCEPT
SELECT 'user_info', id FROM (SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("username") AS "username", nfc_normalize("full_name") AS "full_name" FROM user_info) EXCEPT ALL SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("username") AS "username", nfc_normalize("full_name") AS "full_name" FROM mig_user_info))
EXCEPT
SELECT 'user_info', id FROM (SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("username") AS "username", nfc_normalize("full_name") AS "full_name" FROM mig_user_info) EXCEPT ALL SELECT * FROM (SELECT nfc_normalize("id") AS "id", nfc_normalize("username") AS "username", nfc_normalize("full_name") AS "full_name" FROM user_info)))
