SELECT *
FROM nicotine_surveys
WHERE country_code || product || age_group || gender || year IS NOT NULL AND NOT isnan(pct_users)
QUALIFY row_number() OVER (
    PARTITION BY country_code, product, age_group, gender, year
    ORDER BY ingested_at DESC, pct_users DESC
) = 1
