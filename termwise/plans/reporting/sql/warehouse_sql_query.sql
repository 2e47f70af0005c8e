-- uses: described_facts
SELECT
    estrato,
    count(DISTINCT numero_identificacion) AS estudiantes,
    count(DISTINCT numero_identificacion) FILTER (dropped) AS desertores,
    100 * desertores / estudiantes AS tasa_riesgo
FROM described_facts
WHERE estrato IS NOT NULL AND carrera IS NOT NULL AND semestre = 1
GROUP BY estrato
