-- uses: described_facts
SELECT
    if(motivo ILIKE '%mixt%', 'Mixta', 'Área') AS tipo,
    count(*) AS cantidad,
    (round(10000 * count(*) / (SELECT count(*) FROM f_hechomatricula)) / 100)::DECIMAL(5, 2) AS percent
FROM described_facts
WHERE motivo IS NOT NULL
GROUP BY tipo
