-- uses: enrollments
WITH terms AS (SELECT *, mora IN ('true', '1') AS in_arrears FROM enrollments),
charges AS (
    SELECT *, list(if(in_arrears, valor_semestre, NULL)) OVER (PARTITION BY identificacion ORDER BY place) AS due
    FROM terms
)
SELECT
    fila, identificacion, semestre, in_arrears,
    round_even(list_reduce(due, lambda debt, tuition: coalesce(debt + tuition, 0), 0::DOUBLE) * 100, 0) / 100
        AS valor_deuda
FROM charges
