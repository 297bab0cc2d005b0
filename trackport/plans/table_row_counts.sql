-- Exact row count of every table of both schemas.
SELECT 'pre' AS side, 'assignmentmgr_assignment' AS table_name, count(*) AS row_count FROM assignmentmgr_assignment
UNION ALL
SELECT 'pre' AS side, 'article' AS table_name, count(*) AS row_count FROM article
UNION ALL
SELECT 'pre' AS side, 'folder' AS table_name, count(*) AS row_count FROM folder
UNION ALL
SELECT 'pre' AS side, 'user_info' AS table_name, count(*) AS row_count FROM user_info
UNION ALL
SELECT 'pre' AS side, 'liaison' AS table_name, count(*) AS row_count FROM liaison
UNION ALL
SELECT 'pre' AS side, 'migration_log' AS table_name, count(*) AS row_count FROM migration_log
UNION ALL
SELECT 'post' AS side, 'assignmentmgr_assignment' AS table_name, count(*) AS row_count FROM mig_assignmentmgr_assignment
UNION ALL
SELECT 'post' AS side, 'article' AS table_name, count(*) AS row_count FROM mig_article
UNION ALL
SELECT 'post' AS side, 'folder' AS table_name, count(*) AS row_count FROM mig_folder
UNION ALL
SELECT 'post' AS side, 'user_info' AS table_name, count(*) AS row_count FROM mig_user_info
UNION ALL
SELECT 'post' AS side, 'liaison' AS table_name, count(*) AS row_count FROM mig_liaison
UNION ALL
SELECT 'post' AS side, 'liaison_type' AS table_name, count(*) AS row_count FROM mig_liaison_type
