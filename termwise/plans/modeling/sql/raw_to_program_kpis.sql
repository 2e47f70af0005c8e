-- uses: running_debt, projected_loss
WITH measured AS (
    SELECT e.*, valor_deuda, valor_perdida_por_desercion,
           place = max(place) OVER (PARTITION BY e.identificacion) AS is_last
    FROM enrollments e JOIN running_debt USING (fila) JOIN projected_loss USING (fila)
)
SELECT
    carrera,
    count(*) AS enrollments,
    count(DISTINCT identificacion) AS students,
    count(DISTINCT identificacion) FILTER (fecha_desercion != DATE '3999-12-31') AS dropouts,
    100 * dropouts / students AS dropout_rate,
    sum(valor_perdida_por_desercion) AS loss,
    coalesce(sum(valor_deuda) FILTER (is_last), 0) AS outstanding_debt
FROM measured
GROUP BY carrera
