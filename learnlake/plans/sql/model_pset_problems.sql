-- Problem-set problems, unchanged, in published column order.
SELECT id, content_id, variant, pset_id, content, problem_type, solution, solution_options FROM ib_problems
