WITH one_assignmentmgr_assignment AS (SELECT * FROM (SELECT DISTINCT * FROM assignmentmgr_assignment) QUALIFY count(*) OVER (PARTITION BY id) = 1),
mig_one_assignmentmgr_assignment AS (SELECT * FROM (SELECT DISTINCT * FROM mig_assignmentmgr_assignment) QUALIFY count(*) OVER (PARTITION BY id) = 1),
one_article AS (SELECT * FROM (SELECT DISTINCT * FROM article) QUALIFY count(*) OVER (PARTITION BY id) = 1),
mig_one_article AS (SELECT * FROM (SELECT DISTINCT * FROM mig_article) QUALIFY count(*) OVER (PARTITION BY id) = 1),
one_folder AS (SELECT * FROM (SELECT DISTINCT * FROM folder) QUALIFY count(*) OVER (PARTITION BY id) = 1),
mig_one_folder AS (SELECT * FROM (SELECT DISTINCT * FROM mig_folder) QUALIFY count(*) OVER (PARTITION BY id) = 1),
one_user_info AS (SELECT * FROM (SELECT DISTINCT * FROM user_info) QUALIFY count(*) OVER (PARTITION BY id) = 1),
mig_one_user_info AS (SELECT * FROM (SELECT DISTINCT * FROM mig_user_info) QUALIFY count(*) OVER (PARTITION BY id) = 1),
differing AS (
    SELECT 'assignmentmgr_assignment' AS table_name, 'priority' AS column_name, 'other' AS type, a.priority::VARCHAR AS a, b.priority::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.priority IS DISTINCT FROM b.priority
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'description' AS column_name, 'text' AS type, a.description::VARCHAR AS a, b.description::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.description IS DISTINCT FROM b.description
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'status' AS column_name, 'text' AS type, a.status::VARCHAR AS a, b.status::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.status IS DISTINCT FROM b.status
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'start_date' AS column_name, 'other' AS type, a.start_date::VARCHAR AS a, b.start_date::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.start_date IS DISTINCT FROM b.start_date
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'end_date' AS column_name, 'other' AS type, a.end_date::VARCHAR AS a, b.end_date::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.end_date IS DISTINCT FROM b.end_date
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'percent_complete' AS column_name, 'other' AS type, a.percent_complete::VARCHAR AS a, b.percent_complete::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.percent_complete IS DISTINCT FROM b.percent_complete
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'estimated_hours' AS column_name, 'other' AS type, a.estimated_hours::VARCHAR AS a, b.estimated_hours::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.estimated_hours IS DISTINCT FROM b.estimated_hours
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'estimation_start' AS column_name, 'time' AS type, a.estimation_start::VARCHAR AS a, b.estimation_start::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.estimation_start IS DISTINCT FROM b.estimation_start
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'planned' AS column_name, 'text' AS type, a.planned::VARCHAR AS a, b.planned::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.planned IS DISTINCT FROM b.planned
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'accomplishments' AS column_name, 'text' AS type, a.accomplishments::VARCHAR AS a, b.accomplishments::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.accomplishments IS DISTINCT FROM b.accomplishments
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'issues' AS column_name, 'text' AS type, a.issues::VARCHAR AS a, b.issues::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.issues IS DISTINCT FROM b.issues
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'required_hours' AS column_name, 'other' AS type, a.required_hours::VARCHAR AS a, b.required_hours::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.required_hours IS DISTINCT FROM b.required_hours
    UNION ALL
    SELECT 'assignmentmgr_assignment' AS table_name, 'include_weekends' AS column_name, 'other' AS type, a.include_weekends::VARCHAR AS a, b.include_weekends::VARCHAR AS b FROM one_assignmentmgr_assignment a JOIN mig_one_assignmentmgr_assignment b USING (id) WHERE a.include_weekends IS DISTINCT FROM b.include_weekends
    UNION ALL
    SELECT 'article' AS table_name, 'title' AS column_name, 'text' AS type, a.title::VARCHAR AS a, b.title::VARCHAR AS b FROM one_article a JOIN mig_one_article b USING (id) WHERE a.title IS DISTINCT FROM b.title
    UNION ALL
    SELECT 'article' AS table_name, 'folder_id' AS column_name, 'text' AS type, a.folder_id::VARCHAR AS a, b.folder_id::VARCHAR AS b FROM one_article a JOIN mig_one_article b USING (id) WHERE a.folder_id IS DISTINCT FROM b.folder_id
    UNION ALL
    SELECT 'article' AS table_name, 'created_by_id' AS column_name, 'text' AS type, a.created_by_id::VARCHAR AS a, b.created_by_id::VARCHAR AS b FROM one_article a JOIN mig_one_article b USING (id) WHERE a.created_by_id IS DISTINCT FROM b.created_by_id
    UNION ALL
    SELECT 'article' AS table_name, 'is_deleted' AS column_name, 'other' AS type, a.is_deleted::VARCHAR AS a, b.is_deleted::VARCHAR AS b FROM one_article a JOIN mig_one_article b USING (id) WHERE a.is_deleted IS DISTINCT FROM b.is_deleted
    UNION ALL
    SELECT 'article' AS table_name, 'date_created' AS column_name, 'time' AS type, a.date_created::VARCHAR AS a, b.date_created::VARCHAR AS b FROM one_article a JOIN mig_one_article b USING (id) WHERE a.date_created IS DISTINCT FROM b.date_created
    UNION ALL
    SELECT 'article' AS table_name, 'date_last_modified' AS column_name, 'time' AS type, a.date_last_modified::VARCHAR AS a, b.date_last_modified::VARCHAR AS b FROM one_article a JOIN mig_one_article b USING (id) WHERE a.date_last_modified IS DISTINCT FROM b.date_last_modified
    UNION ALL
    SELECT 'folder' AS table_name, 'mission_id' AS column_name, 'text' AS type, a.mission_id::VARCHAR AS a, b.mission_id::VARCHAR AS b FROM one_folder a JOIN mig_one_folder b USING (id) WHERE a.mission_id IS DISTINCT FROM b.mission_id
    UNION ALL
    SELECT 'folder' AS table_name, 'parent_folder_id' AS column_name, 'text' AS type, a.parent_folder_id::VARCHAR AS a, b.parent_folder_id::VARCHAR AS b FROM one_folder a JOIN mig_one_folder b USING (id) WHERE a.parent_folder_id IS DISTINCT FROM b.parent_folder_id
    UNION ALL
    SELECT 'folder' AS table_name, 'title' AS column_name, 'text' AS type, a.title::VARCHAR AS a, b.title::VARCHAR AS b FROM one_folder a JOIN mig_one_folder b USING (id) WHERE a.title IS DISTINCT FROM b.title
    UNION ALL
    SELECT 'folder' AS table_name, 'is_deleted' AS column_name, 'other' AS type, a.is_deleted::VARCHAR AS a, b.is_deleted::VARCHAR AS b FROM one_folder a JOIN mig_one_folder b USING (id) WHERE a.is_deleted IS DISTINCT FROM b.is_deleted
    UNION ALL
    SELECT 'folder' AS table_name, 'date_created' AS column_name, 'time' AS type, a.date_created::VARCHAR AS a, b.date_created::VARCHAR AS b FROM one_folder a JOIN mig_one_folder b USING (id) WHERE a.date_created IS DISTINCT FROM b.date_created
    UNION ALL
    SELECT 'user_info' AS table_name, 'username' AS column_name, 'text' AS type, a.username::VARCHAR AS a, b.username::VARCHAR AS b FROM one_user_info a JOIN mig_one_user_info b USING (id) WHERE a.username IS DISTINCT FROM b.username
    UNION ALL
    SELECT 'user_info' AS table_name, 'full_name' AS column_name, 'text' AS type, a.full_name::VARCHAR AS a, b.full_name::VARCHAR AS b FROM one_user_info a JOIN mig_one_user_info b USING (id) WHERE a.full_name IS DISTINCT FROM b.full_name
)
SELECT table_name, column_name, CASE
    WHEN type = 'text' AND a = '' AND b IS NULL THEN 'emptied'
    WHEN b IS NULL THEN 'lost'
    WHEN a IS NULL THEN 'filled'
    WHEN type = 'text' AND nfc_normalize(a) = nfc_normalize(b) THEN 'unicode'
    WHEN type = 'text' AND trim(a, chr(32) || chr(9) || chr(13) || chr(10)) = trim(b, chr(32) || chr(9) || chr(13) || chr(10)) THEN 'space'
    WHEN type = 'text' AND lower(a) = lower(b) THEN 'case'
    WHEN type = 'time' AND a[1:19] = b[1:19] THEN 'precision'
    ELSE 'value' END AS kind, count(*) AS n_ids
FROM differing GROUP BY ALL
