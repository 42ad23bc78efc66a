WITH cells AS (
    SELECT struct_pack(
               dataset, freq, indic_bt, indic_is, indic, nace_r2, size_emp, s_adj, unit, geo
           ) AS series,
           fetched_at, heading, max(if(isnan(cell), NULL, cell)) AS cell
    FROM bulk_series UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^p[0-9]{4}')))
    GROUP BY ALL
), compared AS (
    SELECT *, lag(fetched_at) OVER in_order AS previous_fetched_at, lag(cell) OVER in_order AS was
    FROM cells
    WINDOW in_order AS (PARTITION BY series, heading ORDER BY fetched_at)
)
SELECT series.*, fetched_at, previous_fetched_at,
       count(cell) FILTER (was IS NULL) AS n_added,
       count(was) FILTER (cell IS NULL) AS n_removed,
       count(*) FILTER (cell <> was) AS n_revised,
       max(abs(cell - was)) FILTER (cell <> was) AS max_revision
FROM compared
WHERE previous_fetched_at IS NOT NULL
GROUP BY ALL
