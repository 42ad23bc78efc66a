WITH raw (table_name, country_code, series, time, measure) AS (
    SELECT 'retail_trade', country_code, [indic_bt, nace_r2, s_adj, unit], period, index_value
    FROM retail_trade
    UNION ALL
    SELECT 'national_retail', country_code, [], period, index_value FROM national_retail
    UNION ALL
    SELECT 'weather_daily', country_code, [city], date, temperature_2m_mean FROM weather_daily
), checked AS (
    SELECT *,
           if(table_name = 'weather_daily',
              try_cast(time AS DATE)::VARCHAR = time AND length(time) = 10,
              regexp_full_match(time, '[0-9]{4}[-M](0[1-9]|1[0-2])')) AS is_valid
    FROM raw
)
SELECT table_name, country_code, count(*) AS n_rows,
       count(*) - count(time) AS n_null_time,
       count(time) FILTER (is_valid IS NOT TRUE) AS n_bad_time,
       count(*) FILTER (measure IS NULL OR isnan(measure)) AS n_missing,
       count(*) - count(DISTINCT list_append(series, time)) AS n_surplus
FROM checked
GROUP BY ALL
