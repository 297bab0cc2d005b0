-- Missions holding at least one live assignment.
WITH live AS (
  SELECT a.id, f.mission_id, CAST(substr(a.id, 5) AS BIGINT) AS key
  FROM assignmentmgr_assignment a
  JOIN article h ON h.id = a.id AND h.is_deleted = false
  JOIN folder f ON f.id = h.folder_id)
SELECT DISTINCT mission_id FROM live
