-- Per mission: folder counts, roots, broken parents and the longest parent chain.
WITH RECURSIVE up(start_id, node, steps) AS (
  SELECT id, id, 0 FROM folder
  UNION ALL
  SELECT u.start_id, p.id, u.steps + 1
  FROM up u JOIN folder cur ON cur.id = u.node JOIN folder p ON p.id = cur.parent_folder_id
),
depth AS (SELECT start_id, max(steps) AS d FROM up GROUP BY start_id)
SELECT f.mission_id,
       count(*) AS folders,
       count(*) FILTER (WHERE f.is_deleted) AS deleted,
       count(*) FILTER (WHERE f.parent_folder_id IS NULL) AS roots,
       count(*) FILTER (WHERE f.parent_folder_id IS NOT NULL AND p.id IS NULL) AS broken,
       CAST(max(depth.d) AS INTEGER) AS max_depth
FROM folder f LEFT JOIN folder p ON p.id = f.parent_folder_id
JOIN depth ON depth.start_id = f.id
GROUP BY f.mission_id
