SELECT station_nbr, obs_date,
       CASE WHEN trim(COLUMNS(* EXCLUDE (station_nbr, obs_date, codesum)), ' ') IN ('T', 't') THEN 0
            WHEN regexp_full_match(COLUMNS(* EXCLUDE (station_nbr, obs_date, codesum)), ' *[+-]?\d+(\.\d+)? *')
            THEN try_cast(COLUMNS(* EXCLUDE (station_nbr, obs_date, codesum)) AS DOUBLE) END
FROM station_weather
