-- Rows of each table in each mission's copy of the tracker, and in the remainder.
WITH RECURSIVE own AS (
    SELECT DISTINCT mission_id, id FROM folder WHERE mission_id IS NOT NULL
),
folders AS (
    SELECT mission_id, id FROM own
    UNION
    SELECT c.mission_id, f.parent_folder_id FROM folders c JOIN folder f ON f.id = c.id
    WHERE f.parent_folder_id IS NOT NULL
),
articles AS (
    SELECT DISTINCT o.mission_id, a.id, a.created_by_id FROM article a JOIN own o ON o.id = a.folder_id
),
homes AS (SELECT DISTINCT mission_id, id FROM articles),
links AS (SELECT row_number() OVER () AS n, origin_id, target_id FROM liaison),
link_copies AS (
    SELECT h.mission_id, l.n, l.origin_id, l.target_id FROM links l JOIN homes h ON h.id = l.origin_id
    UNION
    SELECT h.mission_id, l.n, l.origin_id, l.target_id FROM links l JOIN homes h ON h.id = l.target_id
),
people AS (
    SELECT mission_id, created_by_id AS id FROM articles
    UNION SELECT mission_id, origin_id FROM link_copies
    UNION SELECT mission_id, target_id FROM link_copies
),
placed AS (
    SELECT c.mission_id, 'folder' AS table_name FROM folder f LEFT JOIN folders c ON c.id = f.id
    UNION ALL
    SELECT o.mission_id, 'article' FROM article a LEFT JOIN own o ON o.id = a.folder_id
    UNION ALL
    SELECT h.mission_id, 'assignmentmgr_assignment' FROM assignmentmgr_assignment a LEFT JOIN homes h ON h.id = a.id
    UNION ALL
    SELECT c.mission_id, 'liaison' FROM links l LEFT JOIN link_copies c ON c.n = l.n
    UNION ALL
    SELECT p.mission_id, 'user_info' FROM user_info u LEFT JOIN people p ON p.id = u.id
),
missions AS (SELECT mission_id FROM own UNION SELECT NULL),
names AS (SELECT unnest(['folder', 'article', 'assignmentmgr_assignment', 'liaison', 'user_info']) AS table_name)
SELECT m.mission_id, t.table_name, count(p.table_name) AS row_count
FROM missions m CROSS JOIN names t
LEFT JOIN placed p ON p.table_name = t.table_name AND p.mission_id IS NOT DISTINCT FROM m.mission_id
GROUP BY m.mission_id, t.table_name
