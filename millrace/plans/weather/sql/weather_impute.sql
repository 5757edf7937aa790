SELECT station_nbr, obs_date, coalesce(tavg, avg(tavg) OVER (PARTITION BY station_nbr, month(obs_date))) AS tavg,
       coalesce(depart, median(depart) OVER ()) AS depart, coalesce(snowfall, 0) AS snowfall,
       coalesce(preciptotal, 0) AS preciptotal, coalesce(stnpressure, avg(stnpressure) OVER ()) AS stnpressure,
       coalesce(avgspeed, avg(avgspeed) OVER ()) AS avgspeed
FROM ${readings}
