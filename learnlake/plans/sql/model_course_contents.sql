-- Course outline with hidden pages; the visibility flag is dropped.
SELECT section, activity_name, lesson_page, content_id FROM course_outline
