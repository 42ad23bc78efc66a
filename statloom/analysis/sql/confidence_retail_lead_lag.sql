WITH retail AS {area_retail_index}, growths AS (
    SELECT own.country_code, make_date(own.year, own.month, 1) AS first_day,
           own.retail_index / earlier.retail_index AS growth, unnest(range(7)) AS lag_months
    FROM retail AS own
    JOIN retail AS earlier USING (country_code, month)
    WHERE earlier.year = own.year - 1 AND earlier.retail_index <> 0
)
SELECT growths.country_code, lag_months, count(value) AS n_pairs,
       if(count(value) >= 3 AND count(DISTINCT value) > 1
              AND count(DISTINCT growth) FILTER (value IS NOT NULL) > 1,
          corr(growth, value), NULL) AS correlation
FROM growths
LEFT JOIN (FROM {current_figures} WHERE origin = 'confidence') AS confidence
    ON confidence.country_code = growths.country_code
   AND confidence.first_day = growths.first_day - to_months(lag_months::INTEGER)
GROUP BY ALL
