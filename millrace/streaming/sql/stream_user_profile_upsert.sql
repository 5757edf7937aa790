SELECT user_id, coalesce(a.country, i.country) AS country, i.language_code,
       CASE WHEN i.user_id IS NULL THEN a.earliest ELSE i.first_seen END AS first_seen, i.user_id IS NULL AS is_new
FROM user_info i
FULL JOIN (
    SELECT user_id, min(ts) AS earliest,
           first(country ORDER BY ts DESC NULLS LAST, action_id DESC) FILTER (country <> '') AS country
    FROM user_actions
    GROUP BY user_id
) a USING (user_id)
