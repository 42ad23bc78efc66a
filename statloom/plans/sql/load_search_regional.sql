SELECT label AS region, search_interest, country_code, keyword, ingested_at
FROM {tracked_scores}
WHERE kind = 'regional' AND timeframe = '2025-01-01 2025-12-31' AND n_keywords = 1
