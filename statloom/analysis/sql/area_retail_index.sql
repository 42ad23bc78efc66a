SELECT country_code, period, year(first_day) AS year, month(first_day) AS month,
       value AS retail_index, source AS data_source
FROM {current_figures}
WHERE origin IN ('national', 'headline') AND period >= '2014'
QUALIFY row_number() OVER (PARTITION BY country_code, period ORDER BY origin = 'headline') = 1
