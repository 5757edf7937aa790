WITH relations (relation_name, kind) AS (
    VALUES ('user_info', 'table'), ('user_actions', 'table'), ('qa_pairs', 'table'),
           ('user_actions_detailed', 'view'), ('user_actions_stats', 'view'), ('detailed_qa_stats', 'view')
), contents (relation_name, user_id) AS (
    SELECT 'user_info', user_id FROM user_info
    UNION ALL SELECT 'user_actions', user_id FROM user_actions
    UNION ALL SELECT 'qa_pairs', user_id FROM qa_pairs
    UNION ALL SELECT 'user_actions_detailed', user_id FROM user_actions
    UNION ALL SELECT 'user_actions_stats', user_id FROM ${bot_hourly_stats}
    UNION ALL SELECT 'detailed_qa_stats', user_id FROM ${bot_question_latency}
)
SELECT relation_name, kind, count(i.user_id) AS row_count,
       CASE WHEN kind = 'table' THEN count(c.user_id) - count(i.user_id) ELSE 0 END AS rejected_count
FROM relations
LEFT JOIN contents c USING (relation_name)
LEFT JOIN user_info i ON i.user_id = c.user_id
GROUP BY relation_name, kind
