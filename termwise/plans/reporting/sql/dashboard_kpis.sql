-- uses: dashboard_summary
WITH rates AS (
    SELECT
        carrera, semestre, kpi, grupo,
        count(DISTINCT numero_identificacion) AS estudiantes,
        count(DISTINCT numero_identificacion) FILTER (dropped) AS desertores
    FROM (SELECT *, unnest([1, 3]) AS kpi, unnest([nivel::VARCHAR, estrato]) AS grupo FROM filtered_facts)
    WHERE numero_identificacion IS NOT NULL AND grupo IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * desertores / estudiantes AS valor, CASE WHEN kpi = 1 THEN valor > 15 END AS breach FROM rates
UNION ALL
SELECT carrera, semestre, 2, 'total', NULL, NULL, total_unidades::DOUBLE, NULL FROM dashboard_summary
