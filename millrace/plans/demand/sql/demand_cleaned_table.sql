WITH selling AS (
    SELECT sale_date, store_nbr, item_nbr, s.station_nbr, obs_date, coalesce(units, 0) AS units,
           list_distinct(string_split(coalesce(codesum, ''), ' ')) AS own, min(sale_date) OVER () AS first_day,
           avg(coalesce(u.units, 0)) OVER w AS avg_daily_sales_item
    FROM store_units u
    JOIN store_stations s USING (store_nbr)
    JOIN station_weather r ON r.station_nbr = s.station_nbr AND obs_date = sale_date
    WINDOW w AS (PARTITION BY store_nbr, item_nbr)
    QUALIFY sum(u.units) OVER w <> 0
), common AS (
    SELECT code FROM (SELECT unnest(own) AS code FROM selling)
    WHERE code <> ''
    GROUP BY code
    HAVING count(*) * 100 >= (SELECT count(*) FROM selling)
)
SELECT sale_date, store_nbr, item_nbr, station_nbr, units, tavg, depart, snowfall, preciptotal, stnpressure, resultdir,
       avgspeed, temperature_diff, comfort_index, avg_temp_last_3_days, avg_precip_last_3_days, daylight_duration,
       heavy_precipitation, weekend, is_holiday, (sale_date - first_day)::INT AS days_since_start, avg_daily_sales_item,
       dense_rank() OVER (ORDER BY of_store DESC)::INT AS store_sales_rank,
       dense_rank() OVER (ORDER BY of_item DESC)::INT AS item_sales_rank,
       day_of_year_sin, day_of_year_cos, season_sin, season_cos, day_of_week_sin, day_of_week_cos, month_sin, month_cos,
       [code FOR code IN kept IF list_contains(own, code)] AS codes
FROM (
    SELECT *, sum(units) OVER (PARTITION BY store_nbr) AS of_store, sum(units) OVER (PARTITION BY item_nbr) AS of_item
    FROM selling
)
JOIN ${weather/weather_clean} USING (station_nbr, obs_date)
JOIN ${weather/weather_features} USING (station_nbr, obs_date)
JOIN ${demand_calendar_features} USING (sale_date)
CROSS JOIN (SELECT coalesce(list(code ORDER BY code), []) AS kept FROM common)
