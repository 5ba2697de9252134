-- Answer choices numbered by record order.
SELECT (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS id, question_id, text, grade, feedback
FROM answer_choices
