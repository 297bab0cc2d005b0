-- Link rows naming an unknown origin or target.
WITH known AS (SELECT id FROM article UNION SELECT id FROM user_info),
flags AS (
  SELECT l.*, l.origin_id IN (SELECT id FROM known) AS o_ok, l.target_id IN (SELECT id FROM known) AS t_ok
  FROM liaison l)
SELECT origin_id, target_id, liaison_type_name, is_deleted, date_created,
       CASE WHEN NOT o_ok AND NOT t_ok THEN 'both' WHEN NOT o_ok THEN 'origin' ELSE 'target' END AS missing_end
FROM flags WHERE NOT o_ok OR NOT t_ok
