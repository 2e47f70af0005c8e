-- uses: described_facts
SELECT carrera, fecha, count(DISTINCT numero_identificacion) AS students
FROM (
    SELECT *, unnest(generate_series(start_day, least(end_day, dropout_day), INTERVAL 1 DAY))::DATE AS fecha
    FROM described_facts
    WHERE numero_identificacion IS NOT NULL AND carrera IS NOT NULL AND end_day IS NOT NULL
)
GROUP BY ALL
