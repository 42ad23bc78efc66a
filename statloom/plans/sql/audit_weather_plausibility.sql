WITH days AS {current_weather}, temps AS (
    SELECT city, date, temperature_2m_mean AS temp FROM days
), problems AS (
    SELECT city, date, 'minimum_above_maximum' AS problem
    FROM days WHERE temperature_2m_min > temperature_2m_max
    UNION ALL
    SELECT city, date, 'mean_outside_range'
    FROM days
    WHERE temperature_2m_mean < temperature_2m_min OR temperature_2m_mean > temperature_2m_max
    UNION ALL
    SELECT city, date, 'negative_amount'
    FROM days WHERE precipitation_sum < 0 OR snowfall_sum < 0 OR wind_speed_10m_max < 0
    UNION ALL
    SELECT own.city, own.date, 'temperature_spike'
    FROM temps AS own
    JOIN temps AS a ON a.city = own.city AND a.date = own.date - 1
    JOIN temps AS b ON b.city = own.city AND b.date = own.date + 1
    WHERE (own.temp - a.temp > 15 AND own.temp - b.temp > 15)
       OR (a.temp - own.temp > 15 AND b.temp - own.temp > 15)
)
SELECT city, date, problem, days.* EXCLUDE (city, date, country_code, weathercode)
FROM problems
JOIN days USING (city, date)
