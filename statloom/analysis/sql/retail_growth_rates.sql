SELECT country_code, indic_bt, nace_r2, s_adj, unit, period, value AS retail_index,
       100 * (value / nullif(first(value) OVER month_ago, 0) - 1) AS mom_pct,
       100 * (value / nullif(first(value) OVER year_ago, 0) - 1) AS yoy_pct,
       if(count(*) OVER last_year = 12, sum(value) OVER last_year / 12, NULL) AS mean_12m
FROM (
    SELECT *, [country_code, indic_bt, nace_r2, s_adj, unit] AS series,
           12 * year(first_day) + month(first_day) AS n
    FROM {current_figures}
    WHERE origin IN ('headline', 'other_trade')
)
WINDOW month_ago AS (PARTITION BY series ORDER BY n RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
       year_ago AS (PARTITION BY series ORDER BY n RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING),
       last_year AS (PARTITION BY series ORDER BY n RANGE 11 PRECEDING)
