WITH sources AS (
    SELECT country_code, period,
           max(value) FILTER (origin = 'national') AS own,
           max(value) FILTER (origin = 'headline') AS fallback
    FROM {current_figures}
    WHERE period >= '2014'
    GROUP BY ALL
), links AS (
    SELECT country_code, count(*) AS n_overlap, sum(own) / nullif(sum(fallback), 0) AS link_factor
    FROM sources
    WHERE own IS NOT NULL AND fallback IS NOT NULL
    GROUP BY ALL
)
SELECT country_code, period, data_source, coalesce(n_overlap, 0) AS n_overlap, link_factor,
       retail_index * if(own IS NULL, coalesce(link_factor, 1), 1) AS spliced_index
FROM {area_retail_index}
JOIN sources USING (country_code, period)
LEFT JOIN links USING (country_code)
