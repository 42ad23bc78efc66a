WITH months AS (
    SELECT city, year(date) AS year, month(date) AS month,
           count(temperature_2m_mean) AS n_days, avg(temperature_2m_mean) AS avg_temp_c
    FROM {current_weather}
    GROUP BY ALL
    HAVING n_days >= 20
), normals AS (
    SELECT city, month, count(*) AS n_years, avg(avg_temp_c) AS normal_temp_c
    FROM months
    GROUP BY ALL
)
SELECT months.*, n_years, normal_temp_c, avg_temp_c - normal_temp_c AS anomaly_c
FROM months
JOIN normals USING (city, month)
