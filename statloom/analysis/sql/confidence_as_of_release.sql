WITH loads AS {monthly_loads}, releases AS (
    SELECT country_code, period, min(ingested_at) AS released_at
    FROM loads
    WHERE origin = 'national'
    GROUP BY ALL
)
SELECT releases.*, known.period AS confidence_period, known.value AS confidence_value
FROM releases
LEFT JOIN (FROM loads WHERE origin = 'confidence') AS known
    ON known.country_code = releases.country_code
   AND known.period <= releases.period AND known.ingested_at <= released_at
QUALIFY row_number() OVER (
    PARTITION BY releases.country_code, releases.period
    ORDER BY known.period DESC, known.ingested_at DESC, known.value DESC
) = 1
