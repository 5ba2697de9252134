-- One row per selected answer text of each question of each attempt.
WITH keyed AS (
  SELECT *, CASE WHEN regexp_matches(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1), '^[+-]?[0-9]+$')
                 THEN TRY_CAST(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1) AS BIGINT) END AS course_id
  FROM gradebook_exports),
current AS (
  SELECT * FROM keyed WHERE course_id IS NOT NULL
  QUALIFY source_path = max(source_path) OVER (PARTITION BY course_id)),
m AS (SELECT course_id, unnest(map_values(attempts)) AS m FROM current),
q AS (SELECT course_id, unnest(map_values(m)) AS q FROM m),
d AS (SELECT course_id, unnest(map_values(q.details)) AS d FROM q),
qs AS (SELECT course_id, d.attempt AS a, unnest(d.questions) AS qq FROM d),
ans AS (SELECT course_id, a, qq.slot AS question_number, unnest(qq.answer) AS answer FROM qs)
SELECT course_id, a.userid AS user_id, a.quiz AS quiz_id, a.id AS attempt_id,
       a.attempt AS attempt_number, question_number, answer
FROM ans WHERE answer IS NOT NULL
