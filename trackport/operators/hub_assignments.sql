-- Items ranked by live link count; every item with rank <= 100.
WITH ends AS (
  SELECT origin_id AS id, 1 AS o, 0 AS t FROM liaison WHERE is_deleted = false
  UNION ALL
  SELECT target_id, 0, 1 FROM liaison WHERE is_deleted = false),
counts AS (SELECT id, count(*) AS n_links, sum(o) AS n_as_origin, sum(t) AS n_as_target FROM ends GROUP BY id),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY n_links DESC) AS INTEGER) AS rank FROM counts)
SELECT id, n_links, rank, CAST(n_as_origin AS BIGINT) AS n_as_origin, CAST(n_as_target AS BIGINT) AS n_as_target
FROM ranked WHERE rank <= 100
