WITH surveyed AS (
    SELECT country_code, year, product, avg(pct_users) AS mean_pct_users
    FROM {stg_nicotine_demographics}
    WHERE country_code IS NOT NULL AND year IS NOT NULL AND pct_users IS NOT NULL
      AND product IN ('snus', 'nicotine_pouch')
    GROUP BY ALL
), searched AS (
    SELECT *, if(product_category = 'Snus', 'snus', 'nicotine_pouch') AS product
    FROM {mart_search_weekly}
    WHERE product_category IS NOT NULL
)
SELECT surveyed.*, count(search_interest) AS n_search_rows,
       avg(search_interest) AS mean_search_interest
FROM surveyed
LEFT JOIN searched USING (country_code, year, product)
GROUP BY ALL
