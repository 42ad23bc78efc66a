SELECT country_code, country_name, date::DATE AS week_start, year(date) AS year,
       month(date) AS month, strftime(date, '%U')::BIGINT AS week_of_year, keyword,
       product_category, if(keyword = 'ZYN', 'ZYN Brand', 'Category Search') AS search_type,
       search_interest, ingested_at
FROM (SELECT DISTINCT * FROM search_weekly WHERE search_interest IS NOT NULL)
LEFT JOIN {country_names} USING (country_code)
LEFT JOIN {keyword_categories} USING (keyword)
