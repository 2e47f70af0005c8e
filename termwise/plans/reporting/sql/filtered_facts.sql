-- uses: described_facts
-- Each fact once for every dashboard filter that keeps it.
WITH by_program AS (
    SELECT * REPLACE (unnest([carrera, NULL]) AS carrera), semestre AS nivel
    FROM described_facts
    WHERE described_facts.carrera IS NOT NULL AND semestre IS NOT NULL
)
SELECT * REPLACE (unnest([semestre, NULL]) AS semestre) FROM by_program
