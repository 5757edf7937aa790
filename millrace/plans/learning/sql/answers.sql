SELECT *, CASE WHEN isfinite(prior_question_elapsed_time) THEN prior_question_elapsed_time::DOUBLE / 1000 END AS seconds
FROM learning_log
WHERE content_type_id = 0 AND answered_correctly IN (0, 1)
