-- Current gradebook per course (greatest path per integer course id) with entry counts.
WITH keyed AS (
  SELECT *, CASE WHEN regexp_matches(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1), '^[+-]?[0-9]+$')
                 THEN TRY_CAST(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1) AS BIGINT) END AS course_id
  FROM gradebook_exports),
current AS (
  SELECT * FROM keyed WHERE course_id IS NOT NULL
  QUALIFY source_path = max(source_path) OVER (PARTITION BY course_id))
SELECT course_id, source_path,
       coalesce(len(usergrades), 0)::BIGINT AS n_users,
       coalesce(len(quizzes), 0)::BIGINT AS n_quizzes,
       coalesce(list_sum(list_transform(map_values(attempts),
           lambda m: coalesce(list_sum(list_transform(map_values(m),
               lambda v: coalesce(len(v.summaries), 0))), 0))), 0)::BIGINT AS n_attempts
FROM current
