SELECT station_nbr, obs_date, tmax - tmin AS temperature_diff, (preciptotal > 0.5)::INT AS heavy_precipitation,
       tavg - 0.55 * (1 - dewpoint / 100) * (tavg - 58) - 0.35 * avgspeed AS comfort_index,
       (lag(tavg, 1) OVER w + lag(tavg, 2) OVER w + lag(tavg, 3) OVER w) / 3 AS avg_temp_last_3_days,
       (lag(preciptotal, 1) OVER w + lag(preciptotal, 2) OVER w + lag(preciptotal, 3) OVER w) / 3 AS avg_precip_last_3_days,
       coalesce(daylight, avg(nullif(sunset - sunrise, 0)) OVER ()) AS daylight_duration
FROM ${weather_clean}
JOIN (SELECT station_nbr, obs_date, daylight FROM ${bridged_values}) USING (station_nbr, obs_date)
WINDOW w AS (PARTITION BY station_nbr ORDER BY obs_date)
