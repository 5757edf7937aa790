WITH split AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM split),
spread AS (SELECT content, content <> '' AND count(DISTINCT [source]) >= 5 AS goes FROM lines GROUP BY content),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text
    FROM lines JOIN spread USING (content)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
