-- Open-input blocks, unchanged.
SELECT id, content_id, variant, content, prompt FROM ib_inputs
