WITH bins AS (
    SELECT bin_nbr::INT AS bin_nbr, low + bin_nbr * width AS upper_edge, low + (bin_nbr - 1) * width AS above,
           upper_edge - width - CASE WHEN bin_nbr = 1 THEN width / 100 ELSE 0 END AS lower_edge
    FROM (SELECT min(seconds) AS low, (max(seconds) - min(seconds)) / 10 AS width FROM ${answers}), range(1, 11) r(bin_nbr)
    WHERE low IS NOT NULL
)
SELECT bin_nbr, lower_edge, upper_edge, count(seconds) AS answer_count, avg(answered_correctly) AS correct_rate
FROM bins
LEFT JOIN ${answers} ON (seconds > above OR bin_nbr = 1) AND (seconds <= upper_edge OR bin_nbr = 10)
GROUP BY ALL
