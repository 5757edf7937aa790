SELECT 'user_info' AS dataset, count(*) AS row_count FROM user_info
UNION ALL SELECT 'user_actions', count(*) FROM user_actions
UNION ALL SELECT 'qa_pairs', count(*) FROM qa_pairs
UNION ALL SELECT 'action_stats', count(*) FROM ${bot_hourly_stats}
UNION ALL SELECT 'qa_stats', count(*) FROM ${bot_question_latency}
UNION ALL SELECT 'analytics', count(*) FROM ${full_mart} WHERE ts > (SELECT max(ts) FROM user_actions) - INTERVAL 24 HOUR
