-- Course names from the first roster entry's matching enrolled courses.
WITH keyed AS (
  SELECT *, CASE WHEN regexp_matches(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1), '^[+-]?[0-9]+$')
                 THEN TRY_CAST(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1) AS BIGINT) END AS course_id
  FROM roster_exports),
current AS (
  SELECT * FROM keyed WHERE course_id IS NOT NULL
  QUALIFY source_path = max(source_path) OVER (PARTITION BY course_id)),
c AS (SELECT course_id, unnest(users[1].enrolledcourses) AS c FROM current)
SELECT c.id AS id, c.fullname AS name FROM c WHERE c.id = course_id
