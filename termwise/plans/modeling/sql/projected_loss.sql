-- uses: enrollments
SELECT
    fila, identificacion, semestre,
    CASE WHEN fecha_desercion != DATE '3999-12-31' AND semestre < 10 THEN 10 - semestre ELSE 0 END AS remaining_terms,
    round_even(
        list_reduce([valor_semestre * pow(1.05::DOUBLE, i) FOR i IN range(1, remaining_terms + 1)],
                    lambda total, term: total + term, 0::DOUBLE) * 100, 0) / 100 AS valor_perdida_por_desercion
FROM enrollments
