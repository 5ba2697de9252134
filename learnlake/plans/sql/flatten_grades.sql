-- One row per course, user and grade item of the current gradebooks.
WITH keyed AS (
  SELECT *, CASE WHEN regexp_matches(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1), '^[+-]?[0-9]+$')
                 THEN TRY_CAST(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1) AS BIGINT) END AS course_id
  FROM gradebook_exports),
current AS (
  SELECT * FROM keyed WHERE course_id IS NOT NULL
  QUALIFY source_path = max(source_path) OVER (PARTITION BY course_id)),
u AS (SELECT course_id, unnest(usergrades) AS u FROM current),
i AS (SELECT course_id, u.userid AS user_id, unnest(u.gradeitems) AS i FROM u)
SELECT course_id, user_id, i.itemname AS assessment_name, i.percentageformatted AS grade_text,
       i.gradedatesubmitted AS time_submitted
FROM i
