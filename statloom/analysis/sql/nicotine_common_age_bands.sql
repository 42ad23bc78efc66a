WITH ages AS (
    SELECT *, unnest(generate_series(age_group[:2]::INTEGER, age_group[4:]::INTEGER)) AS age
    FROM {current_nicotine_use}
    WHERE regexp_full_match(age_group, '[0-9]{2}-[0-9]{2}')
)
SELECT country_code, product, gender, year,
       CASE WHEN age < 30 THEN '16-29' WHEN age < 45 THEN '30-44' WHEN age < 65 THEN '45-64'
            ELSE '65-84' END AS age_band,
       count(*) AS ages_covered, avg(pct_users) AS pct_users
FROM ages
WHERE age BETWEEN 16 AND 84
GROUP BY ALL
