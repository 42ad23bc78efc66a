WITH latest AS (
    SELECT * FROM search_regional
    WHERE keyword IS NOT NULL
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY country_code, keyword)
), regions AS (
    SELECT country_code, keyword, region, max(search_interest) AS interest
    FROM latest
    WHERE region IS NOT NULL AND search_interest > 0
    GROUP BY ALL
)
SELECT country_code, keyword,
       row_number() OVER (PARTITION BY country_code, keyword ORDER BY interest DESC, region)
           AS region_rank,
       region, interest AS search_interest
FROM regions
QUALIFY region_rank <= 3
