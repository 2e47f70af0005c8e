-- uses: described_facts
WITH facts AS (
    SELECT * FROM described_facts WHERE numero_identificacion IS NOT NULL AND semestre IS NOT NULL AND term IS NOT NULL
), entries AS (
    SELECT * FROM facts WHERE semestre = 1
    QUALIFY row_number() OVER (PARTITION BY numero_identificacion ORDER BY term, id_hecho) = 1
), degrees AS (
    SELECT numero_identificacion AS graduate, min(half_year) AS earned
    FROM facts
    WHERE motivo = 'titulo obtenido' AND NOT dropped
    GROUP BY ALL
)
SELECT
    carrera,
    year(start_day)::INT AS entry_year,
    count(*) AS entrants,
    count(earned) AS graduates,
    count(*) FILTER (earned < half_year + 10) AS on_time,
    avg(earned - half_year + 1) AS mean_terms,
    100 * graduates / entrants AS graduation_pct
FROM entries LEFT JOIN degrees ON graduate = numero_identificacion AND earned >= half_year
WHERE carrera IS NOT NULL
GROUP BY carrera, entry_year
