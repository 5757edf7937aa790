WITH reports AS (SELECT station_nbr, obs_date, list_distinct(string_split(coalesce(codesum, ''), ' ')) AS own FROM station_weather),
common AS (
    SELECT code FROM (SELECT unnest(own) AS code FROM reports)
    WHERE code <> ''
    GROUP BY code
    HAVING count(*) * 100 >= (SELECT count(*) FROM reports)
)
SELECT station_nbr, obs_date, [code FOR code IN kept IF list_contains(own, code)] AS codes,
       [list_contains(own, code)::INT FOR code IN kept] AS flags
FROM reports, (SELECT coalesce(list(code ORDER BY code), []) AS kept FROM common)
