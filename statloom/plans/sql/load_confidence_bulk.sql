SELECT freq, indic, s_adj, unit, country_code, period,
       obs_value AS confidence_value, fetched_at AS ingested_at
FROM {unpivot_bulk_periods}
WHERE dataset = 'ei_bsco_m' AND country_code IN ('SE', 'NO', 'DK', 'FI') AND indic = 'BS-CSMCI'
