-- Row count and order-free checksum of every table of both schemas.
WITH d AS (
  SELECT 'pre' AS side, 'assignmentmgr_assignment' AS table_name, CAST(id AS VARCHAR) AS id, md5('(' || CASE WHEN ("id") IS NULL THEN '' WHEN ("id") = '' OR regexp_matches("id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("id", '\', '\\'), '"', '""') || '"' ELSE "id" END || ',' || CASE WHEN (CAST("priority" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("priority" AS VARCHAR)) = '' OR regexp_matches(CAST("priority" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("priority" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("priority" AS VARCHAR) END || ',' || CASE WHEN ("description") IS NULL THEN '' WHEN ("description") = '' OR regexp_matches("description", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("description", '\', '\\'), '"', '""') || '"' ELSE "description" END || ',' || CASE WHEN ("status") IS NULL THEN '' WHEN ("status") = '' OR regexp_matches("status", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("status", '\', '\\'), '"', '""') || '"' ELSE "status" END || ',' || CASE WHEN (CAST("start_date" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("start_date" AS VARCHAR)) = '' OR regexp_matches(CAST("start_date" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("start_date" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("start_date" AS VARCHAR) END || ',' || CASE WHEN (CAST("end_date" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("end_date" AS VARCHAR)) = '' OR regexp_matches(CAST("end_date" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("end_date" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("end_date" AS VARCHAR) END || ',' || CASE WHEN (CAST("percent_complete" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("percent_complete" AS VARCHAR)) = '' OR regexp_matches(CAST("percent_complete" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("percent_complete" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("percent_complete" AS VARCHAR) END || ',' || CASE WHEN (CAST("estimated_hours" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("estimated_hours" AS VARCHAR)) = '' OR regexp_matches(CAST("estimated_hours" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("estimated_hours" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("estimated_hours" AS VARCHAR) END || ',' || CASE WHEN (CAST("estimation_start" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("estimation_start" AS VARCHAR)) = '' OR regexp_matches(CAST("estimation_start" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("estimation_start" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("estimation_start" AS VARCHAR) END || ',' || CASE WHEN ("planned") IS NULL THEN '' WHEN ("planned") = '' OR regexp_matches("planned", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("planned", '\', '\\'), '"', '""') || '"' ELSE "planned" END || ',' || CASE WHEN ("accomplishments") IS NULL THEN '' WHEN ("accomplishments") = '' OR regexp_matches("accomplishments", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("accomplishments", '\', '\\'), '"', '""') || '"' ELSE "accomplishments" END || ',' || CASE WHEN ("issues") IS NULL THEN '' WHEN ("issues") = '' OR regexp_matches("issues", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("issues", '\', '\\'), '"', '""') || '"' ELSE "issues" END || ',' || CASE WHEN (CAST("required_hours" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("required_hours" AS VARCHAR)) = '' OR regexp_matches(CAST("required_hours" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("required_hours" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("required_hours" AS VARCHAR) END || ',' || CASE WHEN (CASE WHEN "include_weekends" THEN 't' WHEN NOT "include_weekends" THEN 'f' END) IS NULL THEN '' WHEN (CASE WHEN "include_weekends" THEN 't' WHEN NOT "include_weekends" THEN 'f' END) = '' OR regexp_matches(CASE WHEN "include_weekends" THEN 't' WHEN NOT "include_weekends" THEN 'f' END, '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CASE WHEN "include_weekends" THEN 't' WHEN NOT "include_weekends" THEN 'f' END, '\', '\\'), '"', '""') || '"' ELSE CASE WHEN "include_weekends" THEN 't' WHEN NOT "include_weekends" THEN 'f' END END || ')') AS h FROM assignmentmgr_assignment
  UNION ALL
  SELECT 'pre' AS side, 'article' AS table_name, CAST(id AS VARCHAR) AS id, md5('(' || CASE WHEN ("id") IS NULL THEN '' WHEN ("id") = '' OR regexp_matches("id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("id", '\', '\\'), '"', '""') || '"' ELSE "id" END || ',' || CASE WHEN ("title") IS NULL THEN '' WHEN ("title") = '' OR regexp_matches("title", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("title", '\', '\\'), '"', '""') || '"' ELSE "title" END || ',' || CASE WHEN ("folder_id") IS NULL THEN '' WHEN ("folder_id") = '' OR regexp_matches("folder_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("folder_id", '\', '\\'), '"', '""') || '"' ELSE "folder_id" END || ',' || CASE WHEN ("created_by_id") IS NULL THEN '' WHEN ("created_by_id") = '' OR regexp_matches("created_by_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("created_by_id", '\', '\\'), '"', '""') || '"' ELSE "created_by_id" END || ',' || CASE WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) IS NULL THEN '' WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) = '' OR regexp_matches(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '\', '\\'), '"', '""') || '"' ELSE CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END END || ',' || CASE WHEN (CAST("date_created" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("date_created" AS VARCHAR)) = '' OR regexp_matches(CAST("date_created" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("date_created" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("date_created" AS VARCHAR) END || ',' || CASE WHEN (CAST("date_last_modified" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("date_last_modified" AS VARCHAR)) = '' OR regexp_matches(CAST("date_last_modified" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("date_last_modified" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("date_last_modified" AS VARCHAR) END || ')') AS h FROM article
  UNION ALL
  SELECT 'pre' AS side, 'folder' AS table_name, CAST(id AS VARCHAR) AS id, md5('(' || CASE WHEN ("id") IS NULL THEN '' WHEN ("id") = '' OR regexp_matches("id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("id", '\', '\\'), '"', '""') || '"' ELSE "id" END || ',' || CASE WHEN ("mission_id") IS NULL THEN '' WHEN ("mission_id") = '' OR regexp_matches("mission_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("mission_id", '\', '\\'), '"', '""') || '"' ELSE "mission_id" END || ',' || CASE WHEN ("parent_folder_id") IS NULL THEN '' WHEN ("parent_folder_id") = '' OR regexp_matches("parent_folder_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("parent_folder_id", '\', '\\'), '"', '""') || '"' ELSE "parent_folder_id" END || ',' || CASE WHEN ("title") IS NULL THEN '' WHEN ("title") = '' OR regexp_matches("title", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("title", '\', '\\'), '"', '""') || '"' ELSE "title" END || ',' || CASE WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) IS NULL THEN '' WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) = '' OR regexp_matches(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '\', '\\'), '"', '""') || '"' ELSE CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END END || ',' || CASE WHEN (CAST("date_created" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("date_created" AS VARCHAR)) = '' OR regexp_matches(CAST("date_created" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("date_created" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("date_created" AS VARCHAR) END || ')') AS h FROM folder
  UNION ALL
  SELECT 'pre' AS side, 'user_info' AS table_name, CAST(id AS VARCHAR) AS id, md5('(' || CASE WHEN ("id") IS NULL THEN '' WHEN ("id") = '' OR regexp_matches("id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("id", '\', '\\'), '"', '""') || '"' ELSE "id" END || ',' || CASE WHEN ("username") IS NULL THEN '' WHEN ("username") = '' OR regexp_matches("username", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("username", '\', '\\'), '"', '""') || '"' ELSE "username" END || ',' || CASE WHEN ("full_name") IS NULL THEN '' WHEN ("full_name") = '' OR regexp_matches("full_name", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("full_name", '\', '\\'), '"', '""') || '"' ELSE "full_name" END || ')') AS h FROM user_info
  UNION ALL
  SELECT 'pre' AS side, 'liaison' AS table_name, CAST(NULL AS VARCHAR) AS id, md5('(' || CASE WHEN ("origin_id") IS NULL THEN '' WHEN ("origin_id") = '' OR regexp_matches("origin_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("origin_id", '\', '\\'), '"', '""') || '"' ELSE "origin_id" END || ',' || CASE WHEN ("target_id") IS NULL THEN '' WHEN ("target_id") = '' OR regexp_matches("target_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("target_id", '\', '\\'), '"', '""') || '"' ELSE "target_id" END || ',' || CASE WHEN ("liaison_type_name") IS NULL THEN '' WHEN ("liaison_type_name") = '' OR regexp_matches("liaison_type_name", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("liaison_type_name", '\', '\\'), '"', '""') || '"' ELSE "liaison_type_name" END || ',' || CASE WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) IS NULL THEN '' WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) = '' OR regexp_matches(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '\', '\\'), '"', '""') || '"' ELSE CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END END || ',' || CASE WHEN (CAST("date_created" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("date_created" AS VARCHAR)) = '' OR regexp_matches(CAST("date_created" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("date_created" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("date_created" AS VARCHAR) END || ')') AS h FROM liaison
  UNION ALL
  SELECT 'pre' AS side, 'migration_log' AS table_name, CAST(NULL AS VARCHAR) AS id, md5('(' || CASE WHEN ("id") IS NULL THEN '' WHEN ("id") = '' OR regexp_matches("id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("id", '\', '\\'), '"', '""') || '"' ELSE "id" END || ',' || CASE WHEN (CAST("logged_at" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("logged_at" AS VARCHAR)) = '' OR regexp_matches(CAST("logged_at" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("logged_at" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("logged_at" AS VARCHAR) END || ',' || CASE WHEN ("phase_from") IS NULL THEN '' WHEN ("phase_from") = '' OR regexp_matches("phase_from", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("phase_from", '\', '\\'), '"', '""') || '"' ELSE "phase_from" END || ',' || CASE WHEN ("phase_to") IS NULL THEN '' WHEN ("phase_to") = '' OR regexp_matches("phase_to", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("phase_to", '\', '\\'), '"', '""') || '"' ELSE "phase_to" END || ',' || CASE WHEN ("tool") IS NULL THEN '' WHEN ("tool") = '' OR regexp_matches("tool", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("tool", '\', '\\'), '"', '""') || '"' ELSE "tool" END || ',' || CASE WHEN ("note") IS NULL THEN '' WHEN ("note") = '' OR regexp_matches("note", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("note", '\', '\\'), '"', '""') || '"' ELSE "note" END || ')') AS h FROM migration_log
  UNION ALL
  SELECT 'post' AS side, 'assignmentmgr_assignment' AS table_name, CAST(id AS VARCHAR) AS id, md5('(' || CASE WHEN ("id") IS NULL THEN '' WHEN ("id") = '' OR regexp_matches("id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("id", '\', '\\'), '"', '""') || '"' ELSE "id" END || ',' || CASE WHEN (CAST("priority" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("priority" AS VARCHAR)) = '' OR regexp_matches(CAST("priority" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("priority" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("priority" AS VARCHAR) END || ',' || CASE WHEN ("description") IS NULL THEN '' WHEN ("description") = '' OR regexp_matches("description", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("description", '\', '\\'), '"', '""') || '"' ELSE "description" END || ',' || CASE WHEN ("status") IS NULL THEN '' WHEN ("status") = '' OR regexp_matches("status", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("status", '\', '\\'), '"', '""') || '"' ELSE "status" END || ',' || CASE WHEN (CAST("start_date" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("start_date" AS VARCHAR)) = '' OR regexp_matches(CAST("start_date" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("start_date" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("start_date" AS VARCHAR) END || ',' || CASE WHEN (CAST("end_date" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("end_date" AS VARCHAR)) = '' OR regexp_matches(CAST("end_date" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("end_date" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("end_date" AS VARCHAR) END || ',' || CASE WHEN (CAST("percent_complete" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("percent_complete" AS VARCHAR)) = '' OR regexp_matches(CAST("percent_complete" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("percent_complete" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("percent_complete" AS VARCHAR) END || ',' || CASE WHEN (CAST("estimated_hours" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("estimated_hours" AS VARCHAR)) = '' OR regexp_matches(CAST("estimated_hours" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("estimated_hours" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("estimated_hours" AS VARCHAR) END || ',' || CASE WHEN (CAST("estimation_start" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("estimation_start" AS VARCHAR)) = '' OR regexp_matches(CAST("estimation_start" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("estimation_start" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("estimation_start" AS VARCHAR) END || ',' || CASE WHEN ("planned") IS NULL THEN '' WHEN ("planned") = '' OR regexp_matches("planned", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("planned", '\', '\\'), '"', '""') || '"' ELSE "planned" END || ',' || CASE WHEN ("accomplishments") IS NULL THEN '' WHEN ("accomplishments") = '' OR regexp_matches("accomplishments", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("accomplishments", '\', '\\'), '"', '""') || '"' ELSE "accomplishments" END || ',' || CASE WHEN ("issues") IS NULL THEN '' WHEN ("issues") = '' OR regexp_matches("issues", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("issues", '\', '\\'), '"', '""') || '"' ELSE "issues" END || ',' || CASE WHEN (CAST("required_hours" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("required_hours" AS VARCHAR)) = '' OR regexp_matches(CAST("required_hours" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("required_hours" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("required_hours" AS VARCHAR) END || ',' || CASE WHEN (CASE WHEN "include_weekends" THEN 't' WHEN NOT "include_weekends" THEN 'f' END) IS NULL THEN '' WHEN (CASE WHEN "include_weekends" THEN 't' WHEN NOT "include_weekends" THEN 'f' END) = '' OR regexp_matches(CASE WHEN "include_weekends" THEN 't' WHEN NOT "include_weekends" THEN 'f' END, '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CASE WHEN "include_weekends" THEN 't' WHEN NOT "include_weekends" THEN 'f' END, '\', '\\'), '"', '""') || '"' ELSE CASE WHEN "include_weekends" THEN 't' WHEN NOT "include_weekends" THEN 'f' END END || ')') AS h FROM mig_assignmentmgr_assignment
  UNION ALL
  SELECT 'post' AS side, 'article' AS table_name, CAST(id AS VARCHAR) AS id, md5('(' || CASE WHEN ("id") IS NULL THEN '' WHEN ("id") = '' OR regexp_matches("id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("id", '\', '\\'), '"', '""') || '"' ELSE "id" END || ',' || CASE WHEN ("title") IS NULL THEN '' WHEN ("title") = '' OR regexp_matches("title", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("title", '\', '\\'), '"', '""') || '"' ELSE "title" END || ',' || CASE WHEN ("folder_id") IS NULL THEN '' WHEN ("folder_id") = '' OR regexp_matches("folder_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("folder_id", '\', '\\'), '"', '""') || '"' ELSE "folder_id" END || ',' || CASE WHEN ("created_by_id") IS NULL THEN '' WHEN ("created_by_id") = '' OR regexp_matches("created_by_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("created_by_id", '\', '\\'), '"', '""') || '"' ELSE "created_by_id" END || ',' || CASE WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) IS NULL THEN '' WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) = '' OR regexp_matches(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '\', '\\'), '"', '""') || '"' ELSE CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END END || ',' || CASE WHEN (CAST("date_created" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("date_created" AS VARCHAR)) = '' OR regexp_matches(CAST("date_created" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("date_created" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("date_created" AS VARCHAR) END || ',' || CASE WHEN (CAST("date_last_modified" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("date_last_modified" AS VARCHAR)) = '' OR regexp_matches(CAST("date_last_modified" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("date_last_modified" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("date_last_modified" AS VARCHAR) END || ')') AS h FROM mig_article
  UNION ALL
  SELECT 'post' AS side, 'folder' AS table_name, CAST(id AS VARCHAR) AS id, md5('(' || CASE WHEN ("id") IS NULL THEN '' WHEN ("id") = '' OR regexp_matches("id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("id", '\', '\\'), '"', '""') || '"' ELSE "id" END || ',' || CASE WHEN ("mission_id") IS NULL THEN '' WHEN ("mission_id") = '' OR regexp_matches("mission_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("mission_id", '\', '\\'), '"', '""') || '"' ELSE "mission_id" END || ',' || CASE WHEN ("parent_folder_id") IS NULL THEN '' WHEN ("parent_folder_id") = '' OR regexp_matches("parent_folder_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("parent_folder_id", '\', '\\'), '"', '""') || '"' ELSE "parent_folder_id" END || ',' || CASE WHEN ("title") IS NULL THEN '' WHEN ("title") = '' OR regexp_matches("title", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("title", '\', '\\'), '"', '""') || '"' ELSE "title" END || ',' || CASE WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) IS NULL THEN '' WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) = '' OR regexp_matches(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '\', '\\'), '"', '""') || '"' ELSE CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END END || ',' || CASE WHEN (CAST("date_created" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("date_created" AS VARCHAR)) = '' OR regexp_matches(CAST("date_created" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("date_created" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("date_created" AS VARCHAR) END || ')') AS h FROM mig_folder
  UNION ALL
  SELECT 'post' AS side, 'user_info' AS table_name, CAST(id AS VARCHAR) AS id, md5('(' || CASE WHEN ("id") IS NULL THEN '' WHEN ("id") = '' OR regexp_matches("id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("id", '\', '\\'), '"', '""') || '"' ELSE "id" END || ',' || CASE WHEN ("username") IS NULL THEN '' WHEN ("username") = '' OR regexp_matches("username", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("username", '\', '\\'), '"', '""') || '"' ELSE "username" END || ',' || CASE WHEN ("full_name") IS NULL THEN '' WHEN ("full_name") = '' OR regexp_matches("full_name", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("full_name", '\', '\\'), '"', '""') || '"' ELSE "full_name" END || ')') AS h FROM mig_user_info
  UNION ALL
  SELECT 'post' AS side, 'liaison' AS table_name, CAST(NULL AS VARCHAR) AS id, md5('(' || CASE WHEN ("origin_id") IS NULL THEN '' WHEN ("origin_id") = '' OR regexp_matches("origin_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("origin_id", '\', '\\'), '"', '""') || '"' ELSE "origin_id" END || ',' || CASE WHEN ("target_id") IS NULL THEN '' WHEN ("target_id") = '' OR regexp_matches("target_id", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("target_id", '\', '\\'), '"', '""') || '"' ELSE "target_id" END || ',' || CASE WHEN ("liaison_type_name") IS NULL THEN '' WHEN ("liaison_type_name") = '' OR regexp_matches("liaison_type_name", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("liaison_type_name", '\', '\\'), '"', '""') || '"' ELSE "liaison_type_name" END || ',' || CASE WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) IS NULL THEN '' WHEN (CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END) = '' OR regexp_matches(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END, '\', '\\'), '"', '""') || '"' ELSE CASE WHEN "is_deleted" THEN 't' WHEN NOT "is_deleted" THEN 'f' END END || ',' || CASE WHEN (CAST("date_created" AS VARCHAR)) IS NULL THEN '' WHEN (CAST("date_created" AS VARCHAR)) = '' OR regexp_matches(CAST("date_created" AS VARCHAR), '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CAST("date_created" AS VARCHAR), '\', '\\'), '"', '""') || '"' ELSE CAST("date_created" AS VARCHAR) END || ')') AS h FROM mig_liaison
  UNION ALL
  SELECT 'post' AS side, 'liaison_type' AS table_name, CAST(NULL AS VARCHAR) AS id, md5('(' || CASE WHEN ("type_name") IS NULL THEN '' WHEN ("type_name") = '' OR regexp_matches("type_name", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("type_name", '\', '\\'), '"', '""') || '"' ELSE "type_name" END || ',' || CASE WHEN ("description") IS NULL THEN '' WHEN ("description") = '' OR regexp_matches("description", '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace("description", '\', '\\'), '"', '""') || '"' ELSE "description" END || ',' || CASE WHEN (CASE WHEN "directed" THEN 't' WHEN NOT "directed" THEN 'f' END) IS NULL THEN '' WHEN (CASE WHEN "directed" THEN 't' WHEN NOT "directed" THEN 'f' END) = '' OR regexp_matches(CASE WHEN "directed" THEN 't' WHEN NOT "directed" THEN 'f' END, '[,()"\\ \t\n\x0B\f\r]') THEN '"' || replace(replace(CASE WHEN "directed" THEN 't' WHEN NOT "directed" THEN 'f' END, '\', '\\'), '"', '""') || '"' ELSE CASE WHEN "directed" THEN 't' WHEN NOT "directed" THEN 'f' END END || ')') AS h FROM mig_liaison_type),
t(side, table_name) AS (VALUES ('pre', 'assignmentmgr_assignment'), ('pre', 'article'), ('pre', 'folder'), ('pre', 'user_info'), ('pre', 'liaison'), ('pre', 'migration_log'), ('post', 'assignmentmgr_assignment'), ('post', 'article'), ('post', 'folder'), ('post', 'user_info'), ('post', 'liaison'), ('post', 'liaison_type')),
parts AS (
  SELECT side, table_name, count(*) AS n,
         sum(CAST(CAST('0x' || substr(h, 1, 16) AS UBIGINT) AS HUGEINT)) AS s1,
         sum(CAST(CAST('0x' || substr(h, 17, 16) AS UBIGINT) AS HUGEINT)) AS s2
  FROM d GROUP BY side, table_name)
SELECT t.side, t.table_name, coalesce(p.n, 0) AS row_count,
       CASE WHEN p.n > 0 THEN md5(CAST(p.n AS VARCHAR) || ':' || CAST(p.s1 AS VARCHAR) || ':' || CAST(p.s2 AS VARCHAR)) END AS checksum
FROM t LEFT JOIN parts p ON p.side = t.side AND p.table_name = t.table_name
