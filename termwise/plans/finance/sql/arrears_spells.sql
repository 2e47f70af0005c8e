-- uses: histories
WITH terms AS (
    SELECT *, count(*) FILTER ((valor_deuda > 0) IS NOT TRUE) OVER student AS paid_terms,
           lead(id_hecho) OVER student IS NOT NULL AS followed
    FROM histories
    WINDOW student AS (PARTITION BY numero_identificacion ORDER BY semestre)
)
SELECT
    numero_identificacion, min(semestre) AS from_level, max(semestre) AS to_level, count(*) AS terms,
    max(valor_deuda) AS peak_debt,
    last(CASE WHEN followed THEN 'cleared' WHEN dropped THEN 'dropped' ELSE 'open' END ORDER BY semestre) AS outcome
FROM terms
WHERE valor_deuda > 0
GROUP BY numero_identificacion, paid_terms
