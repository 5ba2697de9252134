-- One row per quiz attempt summary of the current gradebooks.
WITH keyed AS (
  SELECT *, CASE WHEN regexp_matches(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1), '^[+-]?[0-9]+$')
                 THEN TRY_CAST(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1) AS BIGINT) END AS course_id
  FROM gradebook_exports),
current AS (
  SELECT * FROM keyed WHERE course_id IS NOT NULL
  QUALIFY source_path = max(source_path) OVER (PARTITION BY course_id)),
m AS (SELECT course_id, unnest(map_values(attempts)) AS m FROM current),
q AS (SELECT course_id, unnest(map_values(m)) AS q FROM m),
s AS (SELECT course_id, unnest(q.summaries) AS s FROM q)
SELECT course_id, s.userid AS user_id, s.quiz AS quiz_id, s.id AS attempt_id,
       s.attempt AS attempt_number, s.timestart AS time_started, s.timefinish AS time_finished,
       s.sumgrades AS attempt_grade
FROM s
