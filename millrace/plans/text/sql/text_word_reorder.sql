WITH pieces AS (
    SELECT qa_id, [regexp_extract_all(line, '[^ \t\r\n]+') FOR line IN string_split(answer, chr(10))] AS lines FROM qa_pairs
), words AS (
    SELECT qa_id, word, min(place) AS debut
    FROM (SELECT qa_id, unnest(flatten(lines)) AS word, generate_subscripts(flatten(lines), 1) AS place FROM pieces)
    GROUP BY ALL
)
SELECT qa_id,
       coalesce(array_to_string([array_to_string(list_reverse(line), ' ') FOR line IN lines IF len(line) > 0], E'\n'), '') AS reversed_text,
       coalesce(sorted, []) AS words_by_length
FROM pieces
LEFT JOIN (SELECT qa_id, list(word ORDER BY length(word), debut) AS sorted FROM words GROUP BY qa_id) USING (qa_id)
