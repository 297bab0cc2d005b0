WITH keyed AS (
    SELECT 'assignmentmgr_assignment' AS t, (SELECT count(*) FROM assignmentmgr_assignment p WHERE NOT EXISTS (SELECT 1 FROM mig_assignmentmgr_assignment m WHERE m.id = p.id)) AS restored,
           (SELECT count(*) FROM mig_assignmentmgr_assignment) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_assignmentmgr_assignment)) AS d
    UNION ALL SELECT 'article', (SELECT count(*) FROM article p WHERE NOT EXISTS (SELECT 1 FROM mig_article m WHERE m.id = p.id)),
           (SELECT count(*) FROM mig_article), (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_article))
    UNION ALL SELECT 'folder', (SELECT count(*) FROM folder p WHERE NOT EXISTS (SELECT 1 FROM mig_folder m WHERE m.id = p.id)),
           (SELECT count(*) FROM mig_folder), (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_folder))
    UNION ALL SELECT 'user_info', (SELECT count(*) FROM user_info p WHERE NOT EXISTS (SELECT 1 FROM mig_user_info m WHERE m.id = p.id)),
           (SELECT count(*) FROM mig_user_info), (SELECT count(*) FROM (SELECT DISTINCT * FROM mig_user_info))
), links AS (
    SELECT greatest(sum(side), 0) AS missing FROM (
        SELECT *, 1 AS side FROM liaison UNION ALL SELECT *, -1 FROM mig_liaison)
    GROUP BY origin_id, target_id, liaison_type_name, date_created
)
SELECT t AS table_name, restored, n - d AS copies_dropped, d + restored AS row_count FROM keyed
UNION ALL
SELECT 'liaison', (SELECT sum(missing)::BIGINT FROM links), 0, (SELECT count(*) FROM mig_liaison) + (SELECT sum(missing)::BIGINT FROM links)
