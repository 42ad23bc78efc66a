WITH loaded (table_name, counted_by, label, ingested_at) AS (
    SELECT 'weather_daily', 'city', city, ingested_at FROM weather_daily
    UNION ALL SELECT 'national_retail', 'source', source, ingested_at FROM national_retail
    UNION ALL SELECT 'consumer_surveys', 'survey', survey, ingested_at FROM consumer_surveys
    UNION ALL SELECT 'search_weekly', 'country_code', country_code, ingested_at FROM search_weekly
), audited (table_name) AS (
    VALUES ('weather_daily'), ('national_retail'), ('consumer_surveys'), ('search_weekly')
)
SELECT table_name, counted_by, label, count(*) AS n_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM loaded
GROUP BY ALL
UNION ALL
SELECT table_name, 'total', NULL, count(counted_by), min(ingested_at), max(ingested_at)
FROM audited
LEFT JOIN loaded USING (table_name)
GROUP BY table_name
