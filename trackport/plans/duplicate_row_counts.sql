-- Row count, distinct rows and repeats of every table of both schemas.
SELECT 'pre' AS side, 'assignmentmgr_assignment' AS table_name, (SELECT count(*) FROM assignmentmgr_assignment) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM assignmentmgr_assignment)) AS distinct_rows, (SELECT count(*) FROM assignmentmgr_assignment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assignmentmgr_assignment)) AS repeated_rows
UNION ALL
SELECT 'pre' AS side, 'article' AS table_name, (SELECT count(*) FROM article) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM article)) AS distinct_rows, (SELECT count(*) FROM article) - (SELECT count(*) FROM (SELECT DISTINCT * FROM article)) AS repeated_rows
UNION ALL
SELECT 'pre' AS side, 'folder' AS table_name, (SELECT count(*) FROM folder) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM folder)) AS distinct_rows, (SELECT count(*) FROM folder) - (SELECT count(*) FROM (SELECT DISTINCT * FROM folder)) AS repeated_rows
UNION ALL
SELECT 'pre' AS side, 'user_info' AS table_name, (SELECT count(*) FROM user_info) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_info)) AS distinct_rows, (SELECT count(*) FROM user_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_info)) AS repeated_rows
UNION ALL
SELECT 'pre' AS side, 'liaison' AS table_name, (SELECT count(*) FROM liaison) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM liaison)) AS distinct_rows, (SELECT count(*) FROM liaison) - (SELECT count(*) FROM (SELECT DISTINCT * FROM liaison)) AS repeated_rows
UNION ALL
SELECT 'pre' AS side, 'migration_log' AS table_name, (SELECT count(*) FROM migration_log) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM migration_log)) AS distinct_rows, (SELECT count(*) FROM migration_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM migration_log)) AS repeated_rows
UNION ALL
SELECT 'post' AS side, 'assignmentmgr_assignment' AS table_name, (SELECT count(*) FROM mig_assignmentmgr_assignment) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_assignmentmgr_assignment)) AS distinct_rows, (SELECT count(*) FROM mig_assignmentmgr_assignment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_assignmentmgr_assignment)) AS repeated_rows
UNION ALL
SELECT 'post' AS side, 'article' AS table_name, (SELECT count(*) FROM mig_article) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_article)) AS distinct_rows, (SELECT count(*) FROM mig_article) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_article)) AS repeated_rows
UNION ALL
SELECT 'post' AS side, 'folder' AS table_name, (SELECT count(*) FROM mig_folder) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_folder)) AS distinct_rows, (SELECT count(*) FROM mig_folder) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_folder)) AS repeated_rows
UNION ALL
SELECT 'post' AS side, 'user_info' AS table_name, (SELECT count(*) FROM mig_user_info) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_user_info)) AS distinct_rows, (SELECT count(*) FROM mig_user_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_user_info)) AS repeated_rows
UNION ALL
SELECT 'post' AS side, 'liaison' AS table_name, (SELECT count(*) FROM mig_liaison) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_liaison)) AS distinct_rows, (SELECT count(*) FROM mig_liaison) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_liaison)) AS repeated_rows
UNION ALL
SELECT 'post' AS side, 'liaison_type' AS table_name, (SELECT count(*) FROM mig_liaison_type) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_liaison_type)) AS distinct_rows, (SELECT count(*) FROM mig_liaison_type) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_liaison_type)) AS repeated_rows
