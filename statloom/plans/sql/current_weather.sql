SELECT *
FROM {dated_weather}
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY ingested_at DESC) = 1
