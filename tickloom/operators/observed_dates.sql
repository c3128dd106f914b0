-- Date dimension of the observed candle dates.
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(weekofyear(date) AS INTEGER) AS iso_week, CAST(isodow(date) AS INTEGER) AS iso_day_of_week,
       rpad(dayname(date), 9, ' ') AS day_name, rpad(monthname(date), 9, ' ') AS month_name,
       isodow(date) >= 6 AS is_weekend, day(date) = 1 AS is_month_start, date = last_day(date) AS is_month_end
FROM (SELECT DISTINCT dt AS date FROM raw_candles)
