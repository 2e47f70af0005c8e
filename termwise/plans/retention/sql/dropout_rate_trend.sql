-- uses: described_facts
WITH terms AS (
    SELECT carrera, term, half_year, count(DISTINCT numero_identificacion) AS students,
           count(DISTINCT numero_identificacion) FILTER (dropped) AS dropouts
    FROM described_facts
    WHERE numero_identificacion IS NOT NULL AND carrera IS NOT NULL AND term IS NOT NULL
    GROUP BY ALL
)
SELECT
    carrera, term, students, dropouts,
    100 * dropouts / students AS rate,
    (SELECT 100 * dropouts / students FROM terms WHERE carrera = t.carrera AND term = t.term - 10) AS rate_year_before,
    (SELECT 100 * sum(dropouts) / sum(students) FROM terms
     WHERE carrera = t.carrera AND half_year BETWEEN t.half_year - 3 AND t.half_year) AS rolling_rate
FROM terms t
