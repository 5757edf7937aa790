SELECT b.* EXCLUDE (daylight), r.* EXCLUDE (station_nbr, obs_date)
FROM ${bridged_values} b
JOIN (
    SELECT station_nbr, obs_date, coalesce(COLUMNS(* EXCLUDE (station_nbr, obs_date, tmax, tmin, tavg)), 0) FROM ${readings}
) r USING (station_nbr, obs_date)
