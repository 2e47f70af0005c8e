-- uses: histories
WITH steps AS (
    SELECT
        numero_identificacion, carrera AS to_program,
        lag(carrera) OVER student AS from_program,
        lag(dropped) OVER student AS dropped_before,
        bool_or(dropped) OVER (student ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS dropped_after
    FROM histories
    WHERE carrera IS NOT NULL
    WINDOW student AS (PARTITION BY numero_identificacion ORDER BY semestre)
)
SELECT
    from_program, to_program,
    count(*) AS transfers,
    count(DISTINCT numero_identificacion) AS students,
    count(*) FILTER (dropped_before) AS after_dropout,
    count(*) FILTER (dropped_after) AS dropped_later,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_program) AS share_pct
FROM steps
WHERE from_program != to_program
GROUP BY from_program, to_program
