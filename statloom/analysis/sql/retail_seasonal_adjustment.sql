WITH figures AS (
    SELECT *, 12 * year(first_day) + month(first_day) AS n
    FROM {current_figures}
    WHERE origin = 'national' AND value > 0
), trends AS (
    SELECT own.country_code, own.period, month(own.first_day) AS month, own.value AS retail_index,
           if(count(*) = 13, sum(near.value / if(abs(near.n - own.n) = 6, 24, 12)), NULL) AS trend
    FROM figures AS own
    JOIN figures AS near ON near.country_code = own.country_code AND abs(near.n - own.n) <= 6
    GROUP BY ALL
), ratios AS (
    SELECT country_code, month, avg(retail_index / trend) AS ratio
    FROM trends
    WHERE trend IS NOT NULL
    GROUP BY ALL
), factors AS (
    SELECT country_code, month, ratio / avg(ratio) OVER (PARTITION BY country_code) AS factor
    FROM ratios
    QUALIFY count(*) OVER (PARTITION BY country_code) = 12
)
SELECT country_code, period, retail_index, trend, factor AS seasonal_factor,
       retail_index / factor AS adjusted_index
FROM trends
LEFT JOIN factors USING (country_code, month)
