SELECT dataset, fetched_at, freq, indic_bt, indic_is, indic, nace_r2, size_emp, s_adj, unit,
       geo AS country_code, replace(heading[2:], '_', '-') AS period, obs_value
FROM (UNPIVOT bulk_series ON COLUMNS('^p[0-9]{4}') INTO NAME heading VALUE obs_value)
WHERE NOT isnan(obs_value)
