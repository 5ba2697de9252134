-- Published grade rows per course and assessment name.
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
gkeyed AS (
  SELECT *, CASE WHEN regexp_matches(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1), '^[+-]?[0-9]+$')
                 THEN TRY_CAST(split_part(regexp_extract(source_path, '[^/]*$'), '.json', 1) AS BIGINT) END AS course_id
  FROM gradebook_exports),
gcurrent AS (
  SELECT * FROM gkeyed WHERE course_id IS NOT NULL
  QUALIFY source_path = max(source_path) OVER (PARTITION BY course_id)),
gu AS (SELECT course_id, unnest(usergrades) AS u FROM gcurrent),
gi AS (SELECT course_id, u.userid AS user_id, unnest(u.gradeitems) AS i FROM gu),
named AS (SELECT course_id, user_id, i.itemname AS name, i.percentageformatted AS grade_text
          FROM gi WHERE i.itemname IS NOT NULL),
parsed AS (SELECT *, CASE WHEN grade_text <> '-' AND regexp_matches(trim(grade_text, '% '),
             '^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$')
             THEN TRY_CAST(trim(grade_text, '% ') AS DOUBLE) END AS pct FROM named),
graded AS (SELECT parsed.course_id, parsed.name, users.uuid AS user_uuid, pct FROM parsed
           JOIN users ON parsed.user_id = users.user_id WHERE pct IS NOT NULL)
SELECT course_id, name, count(*) AS grade_count FROM graded GROUP BY 1, 2
