-- uses: described_facts
WITH cells AS (
    SELECT term, attribute, category, 100 * avg(dropped::INT) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY term, attribute) AS weight
    FROM (SELECT term, dropped, semestre::VARCHAR AS semestre, carrera, jornada FROM described_facts)
    UNPIVOT INCLUDE NULLS (category FOR attribute IN (semestre, carrera, jornada))
    GROUP BY term, attribute, category
), terms AS (
    SELECT term, 100 * avg(dropped::INT) AS rate FROM described_facts GROUP BY term
), within_values AS (
    SELECT now.term, now.attribute,
           coalesce(sum((now.rate - earlier.rate) * (now.weight + earlier.weight) / 2), 0) AS rate_effect
    FROM cells now
    LEFT JOIN cells earlier ON earlier.term = now.term - 10 AND earlier.attribute = now.attribute
        AND earlier.category IS NOT DISTINCT FROM now.category
    GROUP BY ALL
)
SELECT w.*, now.rate, earlier.rate AS rate_year_before, now.rate - earlier.rate - rate_effect AS mix_effect
FROM within_values w
JOIN terms now ON now.term = w.term
JOIN terms earlier ON earlier.term = w.term - 10
