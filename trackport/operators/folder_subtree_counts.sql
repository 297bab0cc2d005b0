-- Live assignments in each folder and in its whole subtree.
WITH RECURSIVE up(start_id, node, steps) AS (
  SELECT id, id, 0 FROM folder
  UNION ALL
  SELECT u.start_id, p.id, u.steps + 1
  FROM up u JOIN folder cur ON cur.id = u.node JOIN folder p ON p.id = cur.parent_folder_id
),
live AS (
  SELECT h.folder_id FROM assignmentmgr_assignment a
  JOIN article h ON h.id = a.id AND h.is_deleted = false
  JOIN folder f ON f.id = h.folder_id),
direct AS (SELECT folder_id, count(*) AS n FROM live GROUP BY folder_id),
total AS (SELECT u.node AS folder_id, sum(d.n) AS t FROM up u JOIN direct d ON d.folder_id = u.start_id GROUP BY u.node)
SELECT f.id AS folder_id, CAST(coalesce(d.n, 0) AS BIGINT) AS direct, CAST(coalesce(t.t, 0) AS BIGINT) AS total
FROM folder f LEFT JOIN direct d ON d.folder_id = f.id LEFT JOIN total t ON t.folder_id = f.id
