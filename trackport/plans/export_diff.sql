-- Assignments whose export rows differ between the pre and the migrated tables.
WITH RECURSIVE climb_pre(start_id, lvl, node, title) AS (
  SELECT id, 0, id, title FROM folder WHERE is_deleted = false
  UNION ALL
  SELECT c.start_id, c.lvl + 1, p.id, p.title
  FROM climb_pre c JOIN folder cur ON cur.id = c.node JOIN folder p ON p.id = cur.parent_folder_id
  WHERE p.is_deleted = false AND starts_with(p.id, 'assignmentgrp')
),
paths_pre AS (SELECT start_id AS folder_id, string_agg(title, ' > ' ORDER BY lvl DESC) AS path,
                 count(*) AS depth FROM climb_pre GROUP BY start_id),
succ_pre AS (SELECT origin_id AS id, string_agg(target_id, ',' ORDER BY target_id) AS l FROM liaison
         WHERE liaison_type_name = 'assignmentDependency' AND is_deleted = false GROUP BY origin_id),
pred_pre AS (SELECT target_id AS id, string_agg(origin_id, ',' ORDER BY origin_id) AS l FROM liaison
         WHERE liaison_type_name = 'assignmentDependency' AND is_deleted = false GROUP BY target_id),
ends_pre AS (SELECT origin_id AS id, target_id AS other FROM liaison
         WHERE liaison_type_name = 'Generic' AND is_deleted = false
         UNION ALL
         SELECT target_id, origin_id FROM liaison
         WHERE liaison_type_name = 'Generic' AND is_deleted = false),
assoc_pre AS (SELECT id, string_agg(other, ',' ORDER BY other) AS l FROM ends_pre GROUP BY id),
asg_pre AS (SELECT l.target_id AS id, CASE WHEN u.full_name = 'nobody' THEN NULL ELSE u.full_name END AS assignee
        FROM liaison l JOIN user_info u ON u.id = l.origin_id
        WHERE l.liaison_type_name = 'assignmentAssignment' AND l.is_deleted = false),
export_pre AS (
  SELECT a.id AS assignment_id, a.priority, h.title,
         CASE WHEN regexp_matches(a.description, '[^ ]') THEN a.description ELSE h.title END AS description,
         asg_pre.assignee AS assigned_to, a.status,
         strftime(a.start_date, '%m/%d/%Y') AS start_date, strftime(a.end_date, '%m/%d/%Y') AS end_date,
         a.percent_complete, a.estimated_hours,
         strftime(a.estimation_start, '%m/%d/%Y %I:%M:%S') AS created_date,
         u.full_name AS assignment_created_by, a.planned, a.accomplishments, a.issues,
         a.required_hours AS actual_hours,
         CASE WHEN a.include_weekends THEN '7 Day(Include weekends)' ELSE '5 Day' END AS assignment_calendar,
         p.path AS folder_hierarchy, succ_pre.l AS assignment_successor, pred_pre.l AS assignment_predecessor,
         assoc_pre.l AS assignment_associations, f.mission_id,
         CAST(coalesce(p.depth, 0) AS INTEGER) AS path_depth
  FROM assignmentmgr_assignment a
  JOIN article h ON h.id = a.id AND h.is_deleted = false
  JOIN folder f ON f.id = h.folder_id
  JOIN user_info u ON u.id = h.created_by_id
  LEFT JOIN asg_pre ON asg_pre.id = a.id
  LEFT JOIN succ_pre ON succ_pre.id = a.id
  LEFT JOIN pred_pre ON pred_pre.id = a.id
  LEFT JOIN assoc_pre ON assoc_pre.id = a.id
  LEFT JOIN paths_pre p ON p.folder_id = h.folder_id),
climb_post(start_id, lvl, node, title) AS (
  SELECT id, 0, id, title FROM mig_folder WHERE is_deleted = false
  UNION ALL
  SELECT c.start_id, c.lvl + 1, p.id, p.title
  FROM climb_post c JOIN mig_folder cur ON cur.id = c.node JOIN mig_folder p ON p.id = cur.parent_folder_id
  WHERE p.is_deleted = false AND starts_with(p.id, 'assignmentgrp')
),
paths_post AS (SELECT start_id AS folder_id, string_agg(title, ' > ' ORDER BY lvl DESC) AS path,
                 count(*) AS depth FROM climb_post GROUP BY start_id),
succ_post AS (SELECT origin_id AS id, string_agg(target_id, ',' ORDER BY target_id) AS l FROM mig_liaison
         WHERE liaison_type_name = 'assignmentDependency' AND is_deleted = false GROUP BY origin_id),
pred_post AS (SELECT target_id AS id, string_agg(origin_id, ',' ORDER BY origin_id) AS l FROM mig_liaison
         WHERE liaison_type_name = 'assignmentDependency' AND is_deleted = false GROUP BY target_id),
ends_post AS (SELECT origin_id AS id, target_id AS other FROM mig_liaison
         WHERE liaison_type_name = 'Generic' AND is_deleted = false
         UNION ALL
         SELECT target_id, origin_id FROM mig_liaison
         WHERE liaison_type_name = 'Generic' AND is_deleted = false),
assoc_post AS (SELECT id, string_agg(other, ',' ORDER BY other) AS l FROM ends_post GROUP BY id),
asg_post AS (SELECT l.target_id AS id, CASE WHEN u.full_name = 'nobody' THEN NULL ELSE u.full_name END AS assignee
        FROM mig_liaison l JOIN mig_user_info u ON u.id = l.origin_id
        WHERE l.liaison_type_name = 'assignmentAssignment' AND l.is_deleted = false),
export_post AS (
  SELECT a.id AS assignment_id, a.priority, h.title,
         CASE WHEN regexp_matches(a.description, '[^ ]') THEN a.description ELSE h.title END AS description,
         asg_post.assignee AS assigned_to, a.status,
         strftime(a.start_date, '%m/%d/%Y') AS start_date, strftime(a.end_date, '%m/%d/%Y') AS end_date,
         a.percent_complete, a.estimated_hours,
         strftime(a.estimation_start, '%m/%d/%Y %I:%M:%S') AS created_date,
         u.full_name AS assignment_created_by, a.planned, a.accomplishments, a.issues,
         a.required_hours AS actual_hours,
         CASE WHEN a.include_weekends THEN '7 Day(Include weekends)' ELSE '5 Day' END AS assignment_calendar,
         p.path AS folder_hierarchy, succ_post.l AS assignment_successor, pred_post.l AS assignment_predecessor,
         assoc_post.l AS assignment_associations, f.mission_id,
         CAST(coalesce(p.depth, 0) AS INTEGER) AS path_depth
  FROM mig_assignmentmgr_assignment a
  JOIN mig_article h ON h.id = a.id AND h.is_deleted = false
  JOIN mig_folder f ON f.id = h.folder_id
  JOIN mig_user_info u ON u.id = h.created_by_id
  LEFT JOIN asg_post ON asg_post.id = a.id
  LEFT JOIN succ_post ON succ_post.id = a.id
  LEFT JOIN pred_post ON pred_post.id = a.id
  LEFT JOIN assoc_post ON assoc_post.id = a.id
  LEFT JOIN paths_post p ON p.folder_id = h.folder_id),
a AS (SELECT assignment_id, priority, title, description, assigned_to, status, start_date, end_date, percent_complete, estimated_hours, created_date, assignment_created_by, planned, accomplishments, issues, actual_hours, assignment_calendar, folder_hierarchy, assignment_successor, assignment_predecessor, assignment_associations, mission_id FROM export_pre),
b AS (SELECT assignment_id, priority, title, description, assigned_to, status, start_date, end_date, percent_complete, estimated_hours, created_date, assignment_created_by, planned, accomplishments, issues, actual_hours, assignment_calendar, folder_hierarchy, assignment_successor, assignment_predecessor, assignment_associations, mission_id FROM export_post),
diff AS (SELECT assignment_id FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
         UNION SELECT assignment_id FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a))
SELECT d.assignment_id,
       (SELECT count(*) FROM a WHERE a.assignment_id = d.assignment_id) AS pre_rows,
       (SELECT count(*) FROM b WHERE b.assignment_id = d.assignment_id) AS post_rows,
       CASE WHEN (SELECT count(*) FROM a WHERE a.assignment_id = d.assignment_id) = 0 THEN 'added'
            WHEN (SELECT count(*) FROM b WHERE b.assignment_id = d.assignment_id) = 0 THEN 'removed'
            ELSE 'changed' END AS change
FROM diff d
