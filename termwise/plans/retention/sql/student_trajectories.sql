-- uses: histories
SELECT
    numero_identificacion,
    count(*) AS terms,
    min(semestre) AS first_level,
    max(semestre) AS last_level,
    count(DISTINCT carrera) AS programs,
    count(*) FILTER (dropped) AS dropouts,
    avg(promedio_semestral::DOUBLE) FILTER (promedio_semestral > 0) AS mean_grade,
    max(valor_deuda) AS peak_debt,
    last(CASE WHEN dropped THEN 'dropped' WHEN motivo = 'titulo obtenido' THEN 'graduated' ELSE 'open' END
         ORDER BY semestre) AS standing
FROM histories
GROUP BY numero_identificacion
