WITH unscaled AS (
    SELECT {'unique_id': store_nbr || '_' || item_nbr, 'sale_date': sale_date, 'units': units, 'station': station_nbr} AS sale,
           tavg, depart, snowfall, preciptotal, stnpressure, resultdir, avgspeed, temperature_diff, comfort_index,
           avg_temp_last_3_days, avg_precip_last_3_days, days_since_start, avg_daily_sales_item, store_sales_rank,
           item_sales_rank, daylight_duration
    FROM ${demand_cleaned_table}
), shifted AS (
    SELECT sale, COLUMNS(* EXCLUDE (sale)) - min(COLUMNS(* EXCLUDE (sale))) OVER () FROM unscaled
)
SELECT sale.unique_id, sale.sale_date, sale.units,
       2 * COLUMNS(* EXCLUDE (sale)) / coalesce(nullif(max(COLUMNS(* EXCLUDE (sale))) OVER (), 0), 1) - 1,
       (dense_rank() OVER (ORDER BY sale.station) - 1)::INT AS station_index,
       (count(DISTINCT sale.station) OVER ())::INT AS station_count
FROM shifted
