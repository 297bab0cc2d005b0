-- Key and export file of every exported assignment with a mission.
WITH RECURSIVE climb(start_id, lvl, node, title) AS (
  SELECT id, 0, id, title FROM folder WHERE is_deleted = false
  UNION ALL
  SELECT c.start_id, c.lvl + 1, p.id, p.title
  FROM climb c JOIN folder cur ON cur.id = c.node JOIN folder p ON p.id = cur.parent_folder_id
  WHERE p.is_deleted = false AND starts_with(p.id, 'assignmentgrp')
),
paths AS (SELECT start_id AS folder_id, string_agg(title, ' > ' ORDER BY lvl DESC) AS path,
                 count(*) AS depth FROM climb GROUP BY start_id),
succ AS (SELECT origin_id AS id, string_agg(target_id, ',' ORDER BY target_id) AS l FROM liaison
         WHERE liaison_type_name = 'assignmentDependency' AND is_deleted = false GROUP BY origin_id),
pred AS (SELECT target_id AS id, string_agg(origin_id, ',' ORDER BY origin_id) AS l FROM liaison
         WHERE liaison_type_name = 'assignmentDependency' AND is_deleted = false GROUP BY target_id),
ends AS (SELECT origin_id AS id, target_id AS other FROM liaison
         WHERE liaison_type_name = 'Generic' AND is_deleted = false
         UNION ALL
         SELECT target_id, origin_id FROM liaison
         WHERE liaison_type_name = 'Generic' AND is_deleted = false),
assoc AS (SELECT id, string_agg(other, ',' ORDER BY other) AS l FROM ends GROUP BY id),
asg AS (SELECT l.target_id AS id, CASE WHEN u.full_name = 'nobody' THEN NULL ELSE u.full_name END AS assignee
        FROM liaison l JOIN user_info u ON u.id = l.origin_id
        WHERE l.liaison_type_name = 'assignmentAssignment' AND l.is_deleted = false),
export AS (
  SELECT a.id AS assignment_id, a.priority, h.title,
         CASE WHEN regexp_matches(a.description, '[^ ]') THEN a.description ELSE h.title END AS description,
         asg.assignee AS assigned_to, a.status,
         strftime(a.start_date, '%m/%d/%Y') AS start_date, strftime(a.end_date, '%m/%d/%Y') AS end_date,
         a.percent_complete, a.estimated_hours,
         strftime(a.estimation_start, '%m/%d/%Y %I:%M:%S') AS created_date,
         u.full_name AS assignment_created_by, a.planned, a.accomplishments, a.issues,
         a.required_hours AS actual_hours,
         CASE WHEN a.include_weekends THEN '7 Day(Include weekends)' ELSE '5 Day' END AS assignment_calendar,
         p.path AS folder_hierarchy, succ.l AS assignment_successor, pred.l AS assignment_predecessor,
         assoc.l AS assignment_associations, f.mission_id,
         CAST(coalesce(p.depth, 0) AS INTEGER) AS path_depth
  FROM assignmentmgr_assignment a
  JOIN article h ON h.id = a.id AND h.is_deleted = false
  JOIN folder f ON f.id = h.folder_id
  JOIN user_info u ON u.id = h.created_by_id
  LEFT JOIN asg ON asg.id = a.id
  LEFT JOIN succ ON succ.id = a.id
  LEFT JOIN pred ON pred.id = a.id
  LEFT JOIN assoc ON assoc.id = a.id
  LEFT JOIN paths p ON p.folder_id = h.folder_id),
live AS (
  SELECT a.id, f.mission_id, CAST(substr(a.id, 5) AS BIGINT) AS key
  FROM assignmentmgr_assignment a
  JOIN article h ON h.id = a.id AND h.is_deleted = false
  JOIN folder f ON f.id = h.folder_id),
stats AS (SELECT mission_id, count(*) AS n, min(key) AS min_key, max(key) AS max_key FROM live GROUP BY mission_id)
SELECT DISTINCT e.assignment_id, e.mission_id, CAST(substr(e.assignment_id, 5) AS BIGINT) AS key,
       CASE WHEN s.n < 4500 THEN e.mission_id || '_assignmentExport.csv'
            ELSE e.mission_id || '_assignmentExportPart'
                 || CAST(s.min_key + ((CAST(substr(e.assignment_id, 5) AS BIGINT) - s.min_key) // 4501) * 4501 AS VARCHAR)
                 || '.csv' END AS file_name
FROM export e JOIN stats s ON s.mission_id = e.mission_id
