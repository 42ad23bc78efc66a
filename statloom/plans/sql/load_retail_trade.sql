SELECT freq, indic_bt, nace_r2, s_adj, unit, country_code, period,
       obs_value AS index_value, fetched_at AS ingested_at
FROM {unpivot_bulk_periods}
WHERE dataset = 'sts_trtu_m' AND country_code IN ('SE', 'NO', 'DK', 'FI')
  AND indic_bt = 'VOL_SLS' AND nace_r2 = 'G47' AND s_adj = 'NSA' AND unit = 'I15'
