SELECT country_code, year(date) AS year, month(date) AS month, count(*) AS n_city_days,
       avg(temperature_2m_mean) AS avg_temp_c, sum(precipitation_sum) AS total_precipitation_mm,
       sum(snowfall_sum) AS total_snowfall_cm, avg(wind_speed_10m_max) AS avg_wind_speed
FROM {current_weather}
WHERE year(date) >= 2014
GROUP BY ALL
