-- Courses that take part in research: distinct ids flagged 1.
SELECT DISTINCT course_id FROM research_consent WHERE research_participation = 1
