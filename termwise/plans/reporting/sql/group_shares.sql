-- uses: master_view
WITH counts AS (
    SELECT 'genero' AS breakdown, genero AS label, count(*) AS cantidad, 10 AS steps
    FROM master_view WHERE id_fecha_desercion != 39991231 GROUP BY ALL
    UNION ALL
    SELECT 'jornada', jornada, count(*), 10 FROM master_view WHERE id_fecha_desercion != 39991231 GROUP BY ALL
    UNION ALL
    SELECT 'motivo', motivo, count(*), 100
    FROM described_facts WHERE carrera IS NOT NULL AND semestre IS NOT NULL GROUP BY ALL
)
SELECT breakdown, label, cantidad,
       (round(100 * steps * cantidad / sum(cantidad) OVER (PARTITION BY breakdown)) / steps)::DECIMAL(5, 2) AS percent
FROM counts
QUALIFY label IS NOT NULL
