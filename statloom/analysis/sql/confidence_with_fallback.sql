SELECT country_code, period, origin AS survey, value AS confidence_value,
       if(count(DISTINCT value) OVER own_series > 1,
          (value - avg(value) OVER own_series) / stddev_samp(value) OVER own_series,
          NULL) AS z_score
FROM {current_figures}
WHERE origin IN ('confidence', 'confidence_oecd') AND period >= '2014'
WINDOW own_series AS (PARTITION BY origin, country_code)
QUALIFY row_number() OVER (PARTITION BY country_code, period ORDER BY origin <> 'confidence') = 1
