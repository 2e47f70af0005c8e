-- uses: described_facts
SELECT *
FROM described_facts
WHERE numero_identificacion IS NOT NULL AND semestre >= 1
QUALIFY id_hecho = max(id_hecho) OVER (PARTITION BY numero_identificacion, semestre)
