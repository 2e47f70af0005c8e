-- uses: histories
WITH ranked AS (
    SELECT
        id_hecho, numero_identificacion, promedio_semestral AS grade,
        lag(promedio_semestral) OVER (PARTITION BY numero_identificacion ORDER BY semestre) AS previous_grade,
        count(*) OVER peers AS class_size,
        count(*) OVER (peers ORDER BY promedio_semestral) AS at_or_below
    FROM histories
    WHERE promedio_semestral > 0 AND carrera IS NOT NULL AND term IS NOT NULL
    WINDOW peers AS (PARTITION BY carrera, semestre, term)
)
SELECT *, 10 * at_or_below <= class_size AS bottom_tenth, (previous_grade - grade >= 1) IS TRUE AS sharp_fall
FROM ranked
WHERE bottom_tenth OR sharp_fall
