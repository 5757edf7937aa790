WITH days AS (
    SELECT DISTINCT sale_date, (isodow(sale_date) - 1)::INT AS day_of_week, month(sale_date)::INT AS month_nbr,
           dayofyear(sale_date)::INT AS day_of_year, (month(sale_date) % 12 // 3 + 1)::INT AS season,
           (day(sale_date) + 6) // 7 AS nth
    FROM store_units
)
SELECT sale_date, day_of_week, (day_of_week >= 5)::INT AS weekend, month_nbr, day_of_year, season,
       (sale_date - min(sale_date) OVER ())::INT AS days_since_start,
       (year(sale_date) BETWEEN 2012 AND 2014 AND (
           list_has_any(
               [strftime(sale_date, '%m-%d'), strftime(sale_date + CASE day_of_week WHEN 4 THEN 1 WHEN 0 THEN -1 ELSE 0 END, '%m-%d')],
               ['01-01', '07-04', '11-11', '12-25'])
           OR [month_nbr, day_of_week, nth] IN ([1, 0, 3], [2, 0, 3], [9, 0, 1], [10, 0, 2], [11, 3, 4])
           OR (month_nbr = 5 AND day_of_week = 0 AND day(sale_date) > 24)
       ))::INT AS is_holiday,
       sin(2 * pi() * day_of_year / 365.25) AS day_of_year_sin, cos(2 * pi() * day_of_year / 365.25) AS day_of_year_cos,
       sin(2 * pi() * season / 4) AS season_sin, cos(2 * pi() * season / 4) AS season_cos,
       sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
       sin(2 * pi() * month_nbr / 12) AS month_sin, cos(2 * pi() * month_nbr / 12) AS month_cos
FROM days
