WITH figures AS {current_figures}, gaps AS (
    SELECT country_code, first_day + INTERVAL 1 MONTH AS first_missing,
           lead(first_day) OVER (PARTITION BY country_code ORDER BY first_day) - INTERVAL 1 MONTH
               AS last_missing
    FROM figures
    WHERE origin = 'national'
)
SELECT country_code, strftime(first_missing, '%Y-%m') AS gap_start,
       strftime(last_missing, '%Y-%m') AS gap_end,
       date_diff('month', first_missing, last_missing) + 1 AS n_months,
       (
           SELECT count(*) FROM figures
           WHERE origin = 'headline' AND figures.country_code = gaps.country_code
             AND first_day BETWEEN first_missing AND last_missing
       ) AS n_fillable
FROM gaps
WHERE first_missing <= last_missing
