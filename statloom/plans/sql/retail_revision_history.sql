WITH loads AS (
    SELECT country_code, period, ingested_at, max(value) AS index_value
    FROM {monthly_loads}
    WHERE origin = 'national'
    GROUP BY ALL
), changes AS (
    SELECT * FROM loads
    QUALIFY index_value IS DISTINCT FROM
        lag(index_value) OVER (PARTITION BY country_code, period ORDER BY ingested_at)
)
SELECT country_code, period, row_number() OVER in_order AS version, index_value,
       ingested_at AS valid_from, lead(ingested_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY country_code, period ORDER BY ingested_at)
