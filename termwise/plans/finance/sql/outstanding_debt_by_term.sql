-- uses: described_facts
WITH facts AS (
    SELECT * FROM described_facts WHERE numero_identificacion IS NOT NULL AND carrera IS NOT NULL AND term IS NOT NULL
), positions AS (
    SELECT *
    FROM (SELECT *, unnest((SELECT list(DISTINCT term) FROM facts)) AS as_of FROM facts)
    WHERE term <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, numero_identificacion ORDER BY term DESC, id_hecho DESC) = 1
)
SELECT
    as_of AS term, carrera, count(*) AS debtors, sum(valor_deuda) AS debt,
    coalesce(sum(valor_deuda) FILTER (positions.term < as_of), 0) AS carried_debt,
    coalesce(sum(valor_deuda) FILTER (dropped), 0) AS dropout_debt
FROM positions
WHERE valor_deuda > 0
GROUP BY as_of, carrera
