-- uses: enrollments
WITH by_growth AS (
    SELECT *, unnest([0, 3, 5, 8]) AS growth_pct FROM enrollments WHERE fecha_desercion != DATE '3999-12-31'
), by_length AS (
    SELECT *, unnest([8, 10, 12]) AS program_terms FROM by_growth
), losses AS (
    SELECT *, coalesce(list_sum(
        [valor_semestre * pow(1 + growth_pct / 100, i) FOR i IN range(1, program_terms - semestre + 1)]), 0) AS lost
    FROM by_length
)
SELECT carrera, growth_pct, program_terms, count(*) FILTER (lost > 0) AS charged_rows, sum(lost) AS loss
FROM losses
GROUP BY ALL
