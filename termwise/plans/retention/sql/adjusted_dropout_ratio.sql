-- uses: master_view
WITH enrollments AS (
    SELECT carrera, coalesce(id_fecha_desercion != 39991231, false) AS dropped,
           avg(dropped::INT) OVER (PARTITION BY nivel_semestre, estrato, jornada, ocupacion) AS chance
    FROM master_view
)
SELECT
    carrera,
    count(*) AS enrollments,
    count(*) FILTER (dropped) AS dropouts,
    sum(chance) AS expected,
    dropouts / nullif(expected, 0) AS ratio,
    (dropouts - expected) / nullif(sqrt(sum(chance * (1 - chance))), 0) AS z_score
FROM enrollments
GROUP BY carrera
