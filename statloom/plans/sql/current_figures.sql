SELECT *
FROM {monthly_loads}
QUALIFY row_number() OVER (
    PARTITION BY origin, country_code, indic_bt, nace_r2, s_adj, unit, period
    ORDER BY ingested_at DESC, value DESC, source DESC
) = 1
