-- uses: histories
WITH students AS (
    SELECT first(carrera ORDER BY semestre) AS carrera, min(semestre) AS entry_level, bool_or(dropped) AS left_early,
           coalesce(min(semestre) FILTER (dropped), max(semestre)) AS exit_level
    FROM histories
    GROUP BY numero_identificacion
), exits AS (
    SELECT carrera, exit_level AS semestre, count(*) FILTER (left_early) AS dropouts,
           count(*) FILTER (NOT left_early) AS censored
    FROM students
    WHERE carrera IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT *, (SELECT count(*) FROM students WHERE carrera = e.carrera AND semestre BETWEEN entry_level AND exit_level)
        AS at_risk
    FROM exits e
)
SELECT *, product(1 - dropouts / at_risk) OVER (PARTITION BY carrera ORDER BY semestre) AS survival FROM risks
