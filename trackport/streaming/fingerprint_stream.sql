-- Row count and order-free checksum of the link table and its migrated copy.
WITH d AS (
  SELECT 'liaison' AS table_name, md5('(' || CASE WHEN ("origin_id") IS NULL THEN '' WHEN ("origin_id") = '' OR regexp_matches("origin_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("origin_id", '\', '\\'), '"', '""') || '"' ELSE "origin_id" END || ',' || CASE WHEN ("target_id") IS NULL THEN '' WHEN ("target_id") = '' OR regexp_matches("target_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("target_id", '\', '\\'), '"', '""') || '"' ELSE "target_id" END || ',' || CASE WHEN ("liaison_type_name") IS NULL THEN '' WHEN ("liaison_type_name") = '' OR regexp_matches("liaison_type_name", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("liaison_type_name", '\', '\\'), '"', '""') || '"' ELSE "liaison_type_name" END || ',' || CASE WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) IS NULL THEN '' WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) = '' OR regexp_matches(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '\', '\\'), '"', '""') || '"' ELSE CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END END || ',' || CASE WHEN (CAST("date_created" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("date_created" AS VARCHAR)) = '' OR regexp_matches(CAST("date_created" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("date_created" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("date_created" AS VARCHAR) END || ')') AS h FROM liaison
  UNION ALL
  SELECT 'mig_liaison' AS table_name, md5('(' || CASE WHEN ("origin_id") IS NULL THEN '' WHEN ("origin_id") = '' OR regexp_matches("origin_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("origin_id", '\', '\\'), '"', '""') || '"' ELSE "origin_id" END || ',' || CASE WHEN ("target_id") IS NULL THEN '' WHEN ("target_id") = '' OR regexp_matches("target_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("target_id", '\', '\\'), '"', '""') || '"' ELSE "target_id" END || ',' || CASE WHEN ("liaison_type_name") IS NULL THEN '' WHEN ("liaison_type_name") = '' OR regexp_matches("liaison_type_name", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("liaison_type_name", '\', '\\'), '"', '""') || '"' ELSE "liaison_type_name" END || ',' || CASE WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) IS NULL THEN '' WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) = '' OR regexp_matches(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '\', '\\'), '"', '""') || '"' ELSE CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END END || ',' || CASE WHEN (CAST("date_created" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("date_created" AS VARCHAR)) = '' OR regexp_matches(CAST("date_created" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("date_created" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("date_created" AS VARCHAR) END || ')') AS h FROM mig_liaison),
t(table_name) AS (VALUES ('liaison'), ('mig_liaison')),
parts AS (
  SELECT table_name, count(*) AS n,
         sum(CAST(CAST('0x' || substr(h, 1, 16) AS UBIGINT) AS HUGEINT)) AS s1,
         sum(CAST(CAST('0x' || substr(h, 17, 16) AS UBIGINT) AS HUGEINT)) AS s2
  FROM d GROUP BY table_name)
SELECT t.table_name, coalesce(p.n, 0) AS row_count,
       CASE WHEN p.n > 0 THEN md5(CAST(p.n AS VARCHAR) || ':' || CAST(p.s1 AS VARCHAR) || ':' || CAST(p.s2 AS VARCHAR)) END AS checksum
FROM t LEFT JOIN parts p ON p.table_name = t.table_name
