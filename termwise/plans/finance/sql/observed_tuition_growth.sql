-- uses: histories
WITH changes AS (
    SELECT carrera, (round(1000 * later.valor / earlier.valor) - 1000) / 10 AS growth
    FROM histories earlier JOIN histories later USING (numero_identificacion, carrera)
    WHERE later.semestre = earlier.semestre + 1 AND earlier.valor > 0 AND later.valor > 0
)
SELECT
    carrera,
    count(*) AS steps,
    quantile_disc(growth, 0.25) AS lower_quartile_pct,
    quantile_disc(growth, 0.5) AS median_pct,
    quantile_disc(growth, 0.75) AS upper_quartile_pct,
    100 * count(*) FILTER (growth > 5) / steps AS above_assumed_pct
FROM changes
GROUP BY carrera
