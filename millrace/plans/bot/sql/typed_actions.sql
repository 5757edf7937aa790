SELECT *,
       CASE WHEN starts_with(action_text, 'question:') THEN 'question'
            WHEN starts_with(action_text, 'error:') THEN 'error'
            WHEN action_text IN ('answer', 'start') THEN action_text
            ELSE 'other' END AS action_type,
       CASE WHEN starts_with(action_text, 'question:') THEN substr(action_text, 10) ELSE action_text END AS content
FROM user_actions
