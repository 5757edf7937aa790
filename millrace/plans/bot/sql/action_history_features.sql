WITH steps AS (
    SELECT *, count(*) OVER w AS seen, min(step) OVER w AS debut
    FROM ${action_sequences}
    WINDOW w AS (PARTITION BY user_id, action_type ORDER BY step)
)
SELECT action_id, user_id, action_type, previous_type,
       (min({'rarity': -seen, 'debut': debut, 'kind': action_type}) OVER earlier).kind AS usual_type
FROM steps
WINDOW earlier AS (PARTITION BY user_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
