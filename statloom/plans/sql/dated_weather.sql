SELECT city, try_cast(date AS DATE) AS date, country_code,
       if(isnan(temperature_2m_mean), NULL, temperature_2m_mean) AS temperature_2m_mean,
       if(isnan(temperature_2m_max), NULL, temperature_2m_max) AS temperature_2m_max,
       if(isnan(temperature_2m_min), NULL, temperature_2m_min) AS temperature_2m_min,
       if(isnan(precipitation_sum), NULL, precipitation_sum) AS precipitation_sum,
       if(isnan(snowfall_sum), NULL, snowfall_sum) AS snowfall_sum,
       if(isnan(wind_speed_10m_max), NULL, wind_speed_10m_max) AS wind_speed_10m_max,
       weathercode, ingested_at
FROM weather_daily
WHERE try_cast(date AS DATE)::VARCHAR = date AND length(date) = 10
