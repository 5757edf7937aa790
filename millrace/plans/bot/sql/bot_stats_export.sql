SELECT 'user_actions' AS dataset, action_id AS source_id, user_id, ts, action_text, NULL::VARCHAR AS question,
       NULL::VARCHAR AS answer, i.language_code, i.country, i.first_seen
FROM user_actions LEFT JOIN user_info i USING (user_id)
UNION ALL
SELECT 'qa_pairs', qa_id, user_id, ts, NULL, question, answer, i.language_code, i.country, NULL
FROM qa_pairs LEFT JOIN user_info i USING (user_id)
