-- Question texts and types, unchanged.
SELECT id, text, type FROM question_texts
