SELECT a.action_id, a.user_id, a.ts AS action_time, a.action_type, a.content AS action_content, a.country,
       i.first_seen AS user_first_seen, i.language_code
FROM ${typed_actions} a
LEFT JOIN user_info i USING (user_id)
