-- uses: histories
SELECT
    id_hecho, numero_identificacion,
    lead(id_hecho) OVER student AS return_id_hecho,
    (lead(start_day) OVER student - dropout_day)::INT AS days_away,
    valor_perdida_por_desercion AS loss,
    count(*) OVER (student ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_terms,
    coalesce(sum(valor) OVER (student ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS later_tuition
FROM histories
WINDOW student AS (PARTITION BY numero_identificacion ORDER BY semestre)
QUALIFY dropped
