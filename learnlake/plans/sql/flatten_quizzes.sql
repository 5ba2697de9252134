-- One row per quiz listed in a current gradebook; the course is the quiz's own field.
WITH keyed AS (
  SELECT *, CASE WHEN regexp_matches(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1), '^[+-]?[0-9]+$')
                 THEN TRY_CAST(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1) AS BIGINT) END AS course_id
  FROM gradebook_exports),
current AS (
  SELECT * FROM keyed WHERE course_id IS NOT NULL
  QUALIFY source_path = max(source_path) OVER (PARTITION BY course_id)),
q AS (SELECT unnest(quizzes) AS q FROM current)
SELECT q.id AS quiz_id, q.name AS quiz_name, q.sumgrades AS max_grade, q.course AS course_id FROM q
