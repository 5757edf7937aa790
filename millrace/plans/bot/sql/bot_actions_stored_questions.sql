SELECT a.action_id, p.qa_id, a.user_id, a.ts AS action_time, i.language_code, p.question AS question_text,
       date_diff('microsecond', a.ts, p.ts) / 1e6 AS response_time_seconds
FROM user_actions a
LEFT JOIN user_info i ON i.user_id = a.user_id
LEFT JOIN qa_pairs p ON p.user_id = a.user_id AND a.action_text = 'question: ' || p.question
