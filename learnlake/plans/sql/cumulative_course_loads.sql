-- Loads per course and UTC day with the running total.
WITH keyed AS (
  SELECT *, CASE WHEN regexp_matches(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1), '^[+-]?[0-9]+$')
                 THEN TRY_CAST(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1) AS BIGINT) END AS course_id
  FROM roster_exports),
current AS (
  SELECT * FROM keyed WHERE course_id IS NOT NULL
  QUALIFY source_path = max(source_path) OVER (PARTITION BY course_id)),
entries AS (SELECT course_id, source_path, generate_subscripts(users, 1) AS pos, unnest(users) AS e FROM current),
firsts AS (SELECT e.email AS email, arg_min(e.id, (source_path, pos)) AS user_id,
                  arg_min(e.uuid, (source_path, pos)) AS raw_uuid FROM entries GROUP BY e.email),
users AS (SELECT email, user_id,
                 coalesce(nullif(raw_uuid, ''), 'generated:' || user_id || ':' || coalesce(email, '')) AS uuid
          FROM firsts),
enrollments AS (SELECT users.uuid AS user_uuid, entries.course_id, entries.e.roles[1].shortname AS role
                FROM entries JOIN users ON entries.e.id = users.user_id),
pairs AS (SELECT DISTINCT user_uuid, course_id FROM enrollments WHERE user_uuid IS NOT NULL AND user_uuid <> ''),
loads AS (SELECT * FROM content_loaded c WHERE EXISTS (
  SELECT 1 FROM pairs p WHERE p.user_uuid = c.user_uuid AND p.course_id = c.course_id))
SELECT course_id, day, loads, sum(loads) OVER (PARTITION BY course_id ORDER BY day)::BIGINT AS cumulative FROM (
  SELECT course_id, CAST(to_timestamp(floor(timestamp / 1000.0)) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS loads
  FROM loads WHERE timestamp IS NOT NULL GROUP BY ALL)
