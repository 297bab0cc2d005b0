-- Assignment ids without a 64-bit numeric suffix.
SELECT id, CASE WHEN NOT regexp_full_match(substr(id, 5), '[0-9]+') THEN 'not_numeric' ELSE 'too_large' END AS reason
FROM assignmentmgr_assignment
WHERE NOT regexp_full_match(substr(id, 5), '[0-9]+') OR TRY_CAST(substr(id, 5) AS BIGINT) IS NULL
