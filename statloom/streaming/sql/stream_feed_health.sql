SELECT dataset, (make_timestamp(epoch_us(fetched_at)) + INTERVAL 1 HOUR)::DATE AS fetch_date,
       count(*) AS n_documents,
       count(*) FILTER (
           CASE WHEN is_json THEN json_exists(body, '$.error') ELSE true END
       ) AS n_failed,
       coalesce(sum(strlen(body)), 0)::BIGINT AS n_bytes, max(fetched_at) AS last_fetched_at
FROM (
    -- DuckDB also accepts NaN, Infinity and trailing commas, which JSON doesn't have.
    SELECT *, json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) AS is_json
    FROM landed_documents
)
GROUP BY ALL
