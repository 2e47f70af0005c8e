SELECT
    * EXCLUDE (fila, lote, recibido, registrado),
    CASE WHEN novedad_id IS NULL THEN 'kept' WHEN count(fila) OVER enrollment > 0 THEN 'updated' ELSE 'inserted' END
        AS action
FROM (SELECT * FROM matriculas UNION ALL BY NAME SELECT * FROM novedades)
WHERE identificacion IS NOT NULL AND semestre IS NOT NULL
WINDOW enrollment AS (PARTITION BY identificacion, semestre)
QUALIFY row_number() OVER (enrollment ORDER BY registrado DESC NULLS LAST, novedad_id DESC NULLS LAST, fila DESC) = 1
