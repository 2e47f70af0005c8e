-- uses: described_facts
SELECT
    carrera, term,
    count(*) AS enrollments,
    count(*) FILTER (dropped) AS dropout_facts,
    coalesce(sum(valor_perdida_por_desercion), 0) AS impact,
    CASE WHEN impact <= 50000000 THEN 'CUMPLE' ELSE 'ALERTA' END AS status
FROM described_facts
WHERE carrera IS NOT NULL AND semestre IS NOT NULL AND term IS NOT NULL
GROUP BY carrera, term
