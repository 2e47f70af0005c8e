-- uses: latest_deliveries
SELECT
    carrera, semestre,
    count(*) AS estudiantes,
    count(*) FILTER (dropped) AS desertores,
    100 * desertores / estudiantes AS tasa_desercion,
    CASE WHEN tasa_desercion > 15 THEN 'ALERTA' ELSE 'CUMPLE' END AS status
FROM latest_deliveries
GROUP BY carrera, semestre
