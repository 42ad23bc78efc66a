SELECT city, year(date) AS year, month(date) AS month, count(*) AS n_days,
       avg(temperature_2m_mean) AS avg_temp_c, sum(precipitation_sum) AS total_precipitation_mm,
       sum(snowfall_sum) AS total_snowfall_cm, avg(wind_speed_10m_max) AS avg_wind_speed,
       max(ingested_at) >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS refreshed
FROM {current_weather}
GROUP BY ALL
