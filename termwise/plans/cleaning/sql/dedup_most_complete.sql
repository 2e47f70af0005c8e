-- uses: scored_records
SELECT
    fila, identificacion, semestre, score,
    first_value(fila) OVER (enrollment ORDER BY score DESC, fila) AS kept_fila,
    fila = kept_fila AS kept,
    count(*) OVER enrollment AS group_rows
FROM scored_records
WINDOW enrollment AS (PARTITION BY identificacion, semestre)
