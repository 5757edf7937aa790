SELECT user_id, first_type, second_type, sum(n)::BIGINT AS observations,
       first(action_type ORDER BY n DESC, action_type) AS predicted_type, (max(n) + 1) / (sum(n) + 5) AS probability
FROM (
    SELECT user_id, earlier_type AS first_type, previous_type AS second_type, action_type, count(*) AS n
    FROM ${action_sequences}
    WHERE step > 2
    GROUP BY ALL
)
GROUP BY user_id, first_type, second_type
