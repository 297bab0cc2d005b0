-- Count and key bounds of each mission's live assignments.
WITH live AS (
  SELECT a.id, f.mission_id, CAST(substr(a.id, 5) AS BIGINT) AS key
  FROM assignmentmgr_assignment a
  JOIN article h ON h.id = a.id AND h.is_deleted = false
  JOIN folder f ON f.id = h.folder_id)
SELECT mission_id, count(*) AS n, min(key) AS min_key, max(key) AS max_key FROM live GROUP BY mission_id
