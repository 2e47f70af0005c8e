-- uses: dashboard_filters, filtered_facts
WITH reasons AS (
    SELECT carrera, semestre, motivo, count(*) AS n, sum(valor_perdida_por_desercion) AS loss
    FROM filtered_facts
    GROUP BY ALL
)
SELECT
    o.carrera,
    o.semestre,
    coalesce(sum(n), 0)::BIGINT AS total_servicios,
    coalesce(sum(loss), 0) AS total_unidades,
    concat('[', string_agg('{"tipo":"' || motivo || '","cantidad":' || n || '}', ',' ORDER BY motivo), ']') AS tipos
FROM dashboard_filters o
LEFT JOIN reasons r ON o.carrera IS NOT DISTINCT FROM r.carrera AND o.semestre IS NOT DISTINCT FROM r.semestre
GROUP BY ALL
