WITH city_months AS (
    SELECT area_code, city, strftime(date, '%Y-%m') AS period,
           avg(temperature_2m_mean) AS temp, sum(precipitation_sum) AS rain
    FROM {current_weather}
    JOIN cities USING (city)
    WHERE year(date) >= 2014 AND area_code IS NOT NULL
    GROUP BY ALL
)
SELECT area_code, city_months.period, count(*) AS n_cities, avg(temp) AS avg_temp_c,
       avg(rain) AS avg_precipitation_mm, retail_index
FROM city_months
LEFT JOIN {area_retail_index} AS retail
    ON retail.country_code = area_code AND retail.period = city_months.period
GROUP BY ALL
