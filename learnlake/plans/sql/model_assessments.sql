-- Distinct named grade items numbered by first appearance in document order.
WITH keyed AS (
  SELECT *, CASE WHEN regexp_matches(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1), '^[+-]?[0-9]+$')
                 THEN TRY_CAST(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1) AS BIGINT) END AS course_id
  FROM gradebook_exports),
current AS (
  SELECT * FROM keyed WHERE course_id IS NOT NULL
  QUALIFY source_path = max(source_path) OVER (PARTITION BY course_id)),
u AS (SELECT source_path, generate_subscripts(usergrades, 1) AS up, unnest(usergrades) AS u FROM current),
i AS (SELECT source_path, up, generate_subscripts(u.gradeitems, 1) AS ip, unnest(u.gradeitems) AS i FROM u),
firsts AS (SELECT i.itemname AS name, min((source_path, up, ip)) AS o FROM i
           WHERE i.itemname IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY o) - 1)::BIGINT AS id, name FROM firsts
