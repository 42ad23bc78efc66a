SELECT CASE WHEN try_cast(label AS DATE)::VARCHAR = label AND length(label) = 10
            THEN try_cast(label AS TIMESTAMP) END AS date,
       keyword, search_interest, country_code, ingested_at
FROM {tracked_scores}
WHERE kind = 'weekly' AND timeframe = '2020-01-01 2025-12-31'
