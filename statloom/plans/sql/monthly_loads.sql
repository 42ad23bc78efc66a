-- Every usable monthly row of the retail and consumer tables. "origin" says where it comes from.
WITH raw AS (
    SELECT *, 'national' AS origin, index_value AS value FROM national_retail
    UNION ALL BY NAME
    SELECT *, 'Eurostat' AS source, index_value AS value,
           if(indic_bt = 'VOL_SLS' AND nace_r2 = 'G47' AND s_adj = 'NSA' AND unit = 'I15',
              'headline', 'other_trade') AS origin
    FROM retail_trade
    UNION ALL BY NAME
    SELECT *, survey AS origin, pct_value AS value FROM consumer_surveys
)
SELECT origin, country_code, indic_bt, nace_r2, s_adj, unit, source, value, ingested_at,
       replace(period, 'M', '-') AS period,
       try_cast(replace(period, 'M', '-') || '-01' AS DATE) AS first_day
FROM raw
WHERE country_code IS NOT NULL AND NOT isnan(value)
  AND regexp_full_match(period, '[0-9]{4}[-M](0[1-9]|1[0-2])')
