-- Key ranges of width 100000 whose assignment rows differ as multisets.
WITH a AS (SELECT *, CAST(substr(id, 5) AS BIGINT) // 100000 * 100000 AS range_lo FROM assignmentmgr_assignment),
b AS (SELECT *, CAST(substr(id, 5) AS BIGINT) // 100000 * 100000 AS range_lo FROM mig_assignmentmgr_assignment),
diff AS (SELECT range_lo FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
         UNION SELECT range_lo FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a))
SELECT d.range_lo, (SELECT count(*) FROM a WHERE a.range_lo = d.range_lo) AS pre_rows,
       (SELECT count(*) FROM b WHERE b.range_lo = d.range_lo) AS post_rows
FROM diff d
