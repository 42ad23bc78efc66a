WITH figures AS (
    SELECT *
    FROM search_weekly
    JOIN {keyword_categories} USING (keyword)
    WHERE country_code IS NOT NULL AND date IS NOT NULL AND search_interest IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_code, keyword, date ORDER BY ingested_at DESC, search_interest DESC
    ) = 1
), months AS (
    SELECT country_code, year(date) AS year, month(date) AS month,
           sum(if(product_category = 'Snus', search_interest, 0))::BIGINT AS snus_interest,
           sum(if(product_category = 'Snus', 0, search_interest))::BIGINT AS pouch_interest,
           sum(if(keyword = 'ZYN', search_interest, 0))::BIGINT AS brand_interest
    FROM figures
    GROUP BY ALL
)
SELECT *, pouch_interest / nullif(snus_interest + pouch_interest, 0) AS pouch_share,
       brand_interest / nullif(pouch_interest, 0) AS brand_share
FROM months
