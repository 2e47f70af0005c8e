-- uses: described_facts
WITH facts AS (
    SELECT *, min(term) OVER student AS cohort, half_year - min(half_year) OVER student AS terms_since
    FROM described_facts
    WHERE numero_identificacion IS NOT NULL AND term IS NOT NULL
    WINDOW student AS (PARTITION BY numero_identificacion)
), cohorts AS (
    SELECT cohort, count(DISTINCT numero_identificacion) AS cohort_size FROM facts GROUP BY cohort
)
SELECT
    cohort, terms_since, cohort_size,
    count(DISTINCT numero_identificacion) AS enrolled,
    count(DISTINCT numero_identificacion) FILTER (dropped) AS dropouts,
    100 * enrolled / cohort_size AS retention_pct
FROM facts JOIN cohorts USING (cohort)
GROUP BY cohort, terms_since, cohort_size
