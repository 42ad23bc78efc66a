SELECT country_code, product, age_group, gender, count(*) AS n_years,
       min(year) AS first_year, max(year) AS latest_year,
       last(pct_users ORDER BY year) AS latest_pct,
       last(pct_users ORDER BY year) - first(pct_users ORDER BY year) AS change_pp,
       covar_pop(pct_users, year) / nullif(var_pop(year), 0) AS slope_pp_per_year
FROM {current_nicotine_use}
GROUP BY ALL
