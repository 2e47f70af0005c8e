-- uses: kept_records
WITH as_read AS (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE fila)) FROM matriculas) ON * INTO NAME field VALUE present),
typed AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM typed_records) ON * INTO NAME field VALUE readable),
repaired AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM repaired_records) ON * INTO NAME field VALUE usable),
imputed AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM imputed_records) ON * INTO NAME field VALUE filled),
kept AS (
    UNPIVOT (
        SELECT count(nullif(COLUMNS(*)::VARCHAR, ''))
        FROM (SELECT * REPLACE (0 AS identificacion) FROM kept_records)
    ) ON * INTO NAME field VALUE genuine
)
SELECT
    field,
    (SELECT count(*) FROM matriculas) AS rows_read,
    (SELECT count(*) FROM kept_records) AS rows_kept,
    (SELECT count(*) FROM matriculas) - (SELECT count(*) FROM kept_records) AS duplicates_removed,
    (SELECT count(*) FROM matriculas) - present AS null_cells,
    present - CASE WHEN field = 'telefono' THEN usable ELSE readable END AS unreadable,
    CASE WHEN field = 'telefono' THEN 0 ELSE readable - usable END AS out_of_range,
    filled - usable AS imputed,
    (SELECT count(*) FROM kept_records) - genuine AS defaulted
FROM as_read JOIN typed USING (field) JOIN repaired USING (field) JOIN imputed USING (field) JOIN kept USING (field)
