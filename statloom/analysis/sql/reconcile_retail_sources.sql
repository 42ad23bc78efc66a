WITH figures AS (FROM {current_figures} WHERE period >= '2014'), growths AS (
    SELECT origin, country_code, own.period, own.value / earlier.value AS growth
    FROM figures AS own
    JOIN figures AS earlier USING (origin, country_code)
    WHERE origin IN ('national', 'headline') AND earlier.value <> 0
      AND earlier.first_day = own.first_day - INTERVAL 1 YEAR
), gaps AS (
    SELECT country_code, period, 100 * (own.growth - fallback.growth) AS gap
    FROM growths AS own
    JOIN growths AS fallback USING (country_code, period)
    WHERE own.origin = 'national' AND fallback.origin = 'headline'
)
SELECT country_code, count(*) AS n_months, avg(gap) AS mean_gap_pp,
       avg(abs(gap)) AS mean_abs_gap_pp, max(abs(gap)) AS max_abs_gap_pp,
       last(period ORDER BY abs(gap), period) AS worst_period
FROM gaps
GROUP BY ALL
