SELECT dataset, dimension, code, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY dataset, dimension))::BIGINT AS dataset_rows
FROM (
    SELECT dataset, unnest(['nace_r2', 'indic_bt', 'unit', 's_adj']) AS dimension,
           unnest([nace_r2, indic_bt, unit, s_adj]) AS code
    FROM bulk_series
)
GROUP BY dataset, dimension, code
