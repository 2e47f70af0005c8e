-- uses: master_view
WITH segments AS (
    SELECT
        genero, estrato, ocupacion, financiamiento, jornada, carrera,
        6 - bit_count(grouping(genero, estrato, ocupacion, financiamiento, jornada, carrera)) AS fixed,
        count(DISTINCT numero_identificacion) AS estudiantes,
        count(DISTINCT numero_identificacion) FILTER (id_fecha_desercion != 39991231) AS desertores,
        100 * desertores / estudiantes AS tasa_riesgo
    FROM master_view
    GROUP BY CUBE (genero, estrato, ocupacion, financiamiento, jornada, carrera)
)
SELECT * EXCLUDE fixed, tasa_riesgo / (SELECT nullif(tasa_riesgo, 0) FROM segments WHERE fixed = 0) AS lift,
       tasa_riesgo > 20 AS alert
FROM segments
WHERE fixed BETWEEN 1 AND 3 AND estudiantes >= 30
