-- Current roster per course with entry counts and the first entry's id.
WITH keyed AS (
  SELECT *, CASE WHEN regexp_matches(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1), '^[+-]?[0-9]+$')
                 THEN TRY_CAST(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1) AS BIGINT) END AS course_id
  FROM roster_exports),
current AS (
  SELECT * FROM keyed WHERE course_id IS NOT NULL
  QUALIFY source_path = max(source_path) OVER (PARTITION BY course_id))
SELECT course_id, source_path,
       coalesce(len(users), 0)::BIGINT AS n_entries,
       coalesce(len(list_filter(users, lambda u: u.uuid IS NULL OR u.uuid = '')), 0)::BIGINT AS n_missing_uuid,
       users[1].id AS first_user_id
FROM current
