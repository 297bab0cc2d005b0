-- New, dropped, changed or unchanged, by multiset comparison of each table's rows.
SELECT 'article' AS table_name, CASE WHEN ((SELECT count(*) FROM (SELECT * FROM article EXCEPT ALL SELECT * FROM mig_article)) + (SELECT count(*) FROM (SELECT * FROM mig_article EXCEPT ALL SELECT * FROM article))) > 0 THEN 'changed' ELSE 'unchanged' END AS status
UNION ALL
SELECT 'assignmentmgr_assignment' AS table_name, CASE WHEN ((SELECT count(*) FROM (SELECT * FROM assignmentmgr_assignment EXCEPT ALL SELECT * FROM mig_assignmentmgr_assignment)) + (SELECT count(*) FROM (SELECT * FROM mig_assignmentmgr_assignment EXCEPT ALL SELECT * FROM assignmentmgr_assignment))) > 0 THEN 'changed' ELSE 'unchanged' END AS status
UNION ALL
SELECT 'folder' AS table_name, CASE WHEN ((SELECT count(*) FROM (SELECT * FROM folder EXCEPT ALL SELECT * FROM mig_folder)) + (SELECT count(*) FROM (SELECT * FROM mig_folder EXCEPT ALL SELECT * FROM folder))) > 0 THEN 'changed' ELSE 'unchanged' END AS status
UNION ALL
SELECT 'liaison' AS table_name, CASE WHEN ((SELECT count(*) FROM (SELECT * FROM liaison EXCEPT ALL SELECT * FROM mig_liaison)) + (SELECT count(*) FROM (SELECT * FROM mig_liaison EXCEPT ALL SELECT * FROM liaison))) > 0 THEN 'changed' ELSE 'unchanged' END AS status
UNION ALL
SELECT 'liaison_type' AS table_name, 'new' AS status
UNION ALL
SELECT 'migration_log' AS table_name, 'dropped' AS status
UNION ALL
SELECT 'user_info' AS table_name, CASE WHEN ((SELECT count(*) FROM (SELECT * FROM user_info EXCEPT ALL SELECT * FROM mig_user_info)) + (SELECT count(*) FROM (SELECT * FROM mig_user_info EXCEPT ALL SELECT * FROM user_info))) > 0 THEN 'changed' ELSE 'unchanged' END AS status
