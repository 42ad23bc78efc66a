SELECT CASE origin WHEN 'national' THEN 'national_retail' WHEN 'headline' THEN 'retail_trade'
            ELSE origin END AS feed,
       country_code, max(period) AS latest_period,
       date_diff('month', max(first_day), max(max(first_day)) OVER (PARTITION BY origin))
           AS months_behind,
       max(ingested_at) AS last_ingested_at
FROM {monthly_loads}
WHERE origin IN ('national', 'headline', 'confidence', 'confidence_oecd')
GROUP BY origin, country_code
