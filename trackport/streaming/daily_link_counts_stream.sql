-- New links per day of creation and exact type, with the live ones among them.
SELECT CAST(date_created AS DATE) AS day, liaison_type_name, count(*) AS n_rows,
       count(*) FILTER (WHERE is_deleted = false) AS n_live
FROM liaison GROUP BY ALL
