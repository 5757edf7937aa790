WITH questions AS (SELECT action_id, substr(action_text, 10) AS text FROM user_actions WHERE starts_with(action_text, 'question:')),
characters AS (
    SELECT action_id, unnest(regexp_extract_all(text, '(?s).')) AS c, unnest(range(length(text))) AS place FROM questions
), runs AS (
    SELECT action_id, min(place) AS start, c || CASE WHEN count(*) > 1 THEN count(*)::VARCHAR ELSE '' END AS piece
    FROM (SELECT *, place - row_number() OVER (PARTITION BY action_id, c ORDER BY place) AS run FROM characters)
    GROUP BY action_id, c, run
)
SELECT action_id, len(regexp_extract_all(text, '[^ \t\r\n]+'))::INT AS word_count, coalesce(joined, '') AS packed,
       length(joined) / length(text) AS packed_ratio,
       list_reduce(
           [''] || regexp_extract_all(text, '[()\[\]{}]'),
           lambda pending, bracket: regexp_replace(pending || bracket, '(\(\)|\[\]|\{\})$', '')
       ) = '' AS balanced,
       nullif(regexp_extract(text, '([A-Za-z]+)\.', 1), '') AS title
FROM questions
LEFT JOIN (SELECT action_id, string_agg(piece, '' ORDER BY start) AS joined FROM runs GROUP BY action_id) USING (action_id)
