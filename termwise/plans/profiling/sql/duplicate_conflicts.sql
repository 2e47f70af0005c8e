-- uses: typed_records
SELECT
    identificacion, semestre,
    count(*) AS group_rows,
    count(DISTINCT valor_semestre) AS tuitions,
    count(DISTINCT promedio) AS grades,
    count(*) FILTER (fecha_desercion != DATE '3999-12-31') AS dropout_rows,
    min(valor_semestre) AS min_tuition,
    max(valor_semestre) AS max_tuition
FROM typed_records
WHERE identificacion IS NOT NULL AND semestre IS NOT NULL
GROUP BY identificacion, semestre
HAVING tuitions > 1 OR grades > 1 OR dropout_rows NOT IN (0, group_rows)
