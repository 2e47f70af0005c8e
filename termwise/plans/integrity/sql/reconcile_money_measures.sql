WITH facts AS (
    SELECT f.*, a.numero_identificacion, s.semestre, s.valor, coalesce(id_fecha_desercion != 39991231, false) AS dropped
    FROM f_hechomatricula f
    LEFT JOIN d_alumno a USING (id_alumno)
    LEFT JOIN d_semestre s USING (id_semestre)
), measures AS (
    SELECT
        id_hecho, numero_identificacion, semestre, 'loss' AS measure, valor_perdida_por_desercion AS stored,
        if(dropped, round_even(list_reduce([valor::DOUBLE * pow(1.05::DOUBLE, i) FOR i IN range(1, 11 - semestre)],
                                           lambda total, step: total + step, 0::DOUBLE) * 100, 0) / 100, 0) AS expected
    FROM facts
    UNION ALL
    SELECT
        f.id_hecho, f.numero_identificacion, f.semestre, 'debt', f.valor_deuda,
        if(f.valor_deuda = 0, 0, f.valor + CASE WHEN earlier.id_hecho IS NOT NULL THEN earlier.valor_deuda
                                                WHEN f.numero_identificacion IS NOT NULL THEN 0 END)::DOUBLE
    FROM facts f
    LEFT JOIN facts earlier
        ON earlier.numero_identificacion = f.numero_identificacion AND earlier.semestre < f.semestre
    QUALIFY row_number() OVER (PARTITION BY f.id_hecho ORDER BY earlier.semestre DESC, earlier.id_hecho DESC) = 1
)
SELECT
    * EXCLUDE (semestre),
    CASE WHEN stored IS NULL THEN 'missing'
         WHEN expected IS NOT NULL THEN 'misstated'
         WHEN semestre IS NULL THEN 'no_semester'
         WHEN numero_identificacion IS NULL THEN 'no_student'
         ELSE 'no_earlier_balance' END AS problem
FROM measures
WHERE coalesce(round(100 * stored) != round(100 * expected), true)
