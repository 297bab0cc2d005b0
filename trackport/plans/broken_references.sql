WITH uses AS (
    SELECT 'assignmentmgr_assignment' AS table_name, 'id' AS column_name, id AS missing_id, 'a' AS target FROM mig_assignmentmgr_assignment
    UNION ALL SELECT 'article', 'folder_id', folder_id, 'f' FROM mig_article
    UNION ALL SELECT 'article', 'created_by_id', created_by_id, 'u' FROM mig_article
    UNION ALL SELECT 'folder', 'parent_folder_id', parent_folder_id, 'f' FROM mig_folder
    UNION ALL SELECT 'liaison', 'origin_id', origin_id, 'au' FROM mig_liaison
    UNION ALL SELECT 'liaison', 'target_id', target_id, 'au' FROM mig_liaison
), before AS (
    SELECT DISTINCT 'a' AS kind, id FROM article UNION SELECT 'f', id FROM folder UNION SELECT 'u', id FROM user_info
), later AS (
    SELECT DISTINCT 'a' AS kind, id FROM mig_article UNION SELECT 'f', id FROM mig_folder UNION SELECT 'u', id FROM mig_user_info
)
SELECT table_name, column_name, missing_id, count(*) AS n_rows FROM uses
WHERE missing_id IS NOT NULL
  AND missing_id || '|' || target IN (SELECT id || '|' || t FROM before, (VALUES ('a'), ('f'), ('u'), ('au')) v(t) WHERE contains(t, kind))
  AND missing_id || '|' || target NOT IN (SELECT id || '|' || t FROM later, (VALUES ('a'), ('f'), ('u'), ('au')) v(t) WHERE contains(t, kind) AND id IS NOT NULL)
GROUP BY ALL
