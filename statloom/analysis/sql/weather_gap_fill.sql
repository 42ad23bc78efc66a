WITH observed AS (
    SELECT city, date, temperature_2m_mean AS temp
    FROM {current_weather}
    WHERE temperature_2m_mean IS NOT NULL
), calendar AS (
    SELECT city, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM observed
    GROUP BY city
)
SELECT calendar.city, day AS date,
       CASE
           WHEN a.date = day THEN a.temp
           WHEN b.date - a.date <= 8
               THEN (a.temp * (b.date - day) + b.temp * (day - a.date)) / (b.date - a.date)
       END AS temp_mean,
       CASE
           WHEN a.date = day THEN 'observed'
           WHEN b.date - a.date <= 8 THEN 'interpolated'
           ELSE 'missing'
       END AS status
FROM calendar
ASOF JOIN observed AS a ON a.city = calendar.city AND a.date <= day
ASOF JOIN observed AS b ON b.city = calendar.city AND b.date >= day
