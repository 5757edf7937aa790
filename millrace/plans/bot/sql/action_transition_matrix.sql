WITH kinds AS (SELECT unnest(['answer', 'error', 'other', 'question', 'start']) AS kind)
SELECT a.kind AS previous_type, b.kind AS next_type, count(s.action_id) AS transition_count,
       count(s.action_id) / greatest(1, sum(count(s.action_id)) OVER (PARTITION BY a.kind)) AS probability
FROM kinds a
CROSS JOIN kinds b
LEFT JOIN ${action_sequences} s ON s.previous_type = a.kind AND s.action_type = b.kind
GROUP BY a.kind, b.kind
