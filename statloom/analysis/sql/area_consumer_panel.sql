SELECT country_code, period, retail_index, value AS confidence_value,
       (
           SELECT avg(pct_value) FROM consumer_surveys AS answers
           WHERE survey = 'buying_online' AND NOT isnan(pct_value)
             AND answers.country_code = retail.country_code AND answers.period = retail.period[:4]
       ) AS ecommerce_pct
FROM {area_retail_index} AS retail
LEFT JOIN (FROM {current_figures} WHERE origin = 'confidence') USING (country_code, period)
