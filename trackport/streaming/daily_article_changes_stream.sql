-- Header changes per day of last change and mission (NULL when the folder is unknown).
SELECT CAST(h.date_last_modified AS DATE) AS day, f.mission_id, count(*) AS n_changes,
       count(*) FILTER (WHERE h.is_deleted = true) AS n_deleted
FROM article h LEFT JOIN folder f ON f.id = h.folder_id
GROUP BY ALL
