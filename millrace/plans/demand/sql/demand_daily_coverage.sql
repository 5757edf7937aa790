SELECT sale_date, count(*) AS row_count, count(DISTINCT store_nbr) AS unique_stores,
       count(*) - count(s.station_nbr) AS rows_without_station, count(s.station_nbr) - count(w.obs_date) AS rows_without_weather
FROM store_units
LEFT JOIN store_stations s USING (store_nbr)
LEFT JOIN station_weather w ON w.station_nbr = s.station_nbr AND w.obs_date = sale_date
GROUP BY sale_date
