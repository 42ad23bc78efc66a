SELECT freq, indic_is, nace_r2, size_emp, unit, country_code, period,
       obs_value AS pct_value, fetched_at AS ingested_at
FROM {unpivot_bulk_periods}
WHERE dataset = 'isoc_ec_eseln2' AND country_code IN ('SE', 'NO', 'DK', 'FI')
