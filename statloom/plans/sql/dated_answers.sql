SELECT *, try_cast(period[:4] AS BIGINT) AS year
FROM consumer_surveys
WHERE NOT isnan(pct_value) AND country_code IN ('SE', 'NO', 'DK', 'FI')
  AND (period IS NULL OR regexp_full_match(period[:4], '[0-9]+'))
