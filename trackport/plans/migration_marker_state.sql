-- How a log-based run marker reads: its count, latest time and the phase it implies.
SELECT count(*) AS n_markers, max(logged_at) AS last_marked_at,
       CASE WHEN count(*) = 1 THEN 'post' ELSE 'pre' END AS phase
FROM migration_log WHERE id = 'Datacomparator'
