-- uses: described_facts
SELECT numero_identificacion, term AS last_term, max(half_year) OVER () - half_year AS terms_absent,
       carrera, valor_deuda
FROM described_facts
WHERE numero_identificacion IS NOT NULL AND term IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY numero_identificacion ORDER BY term DESC, id_hecho DESC) = 1
    AND terms_absent >= 2 AND NOT dropped AND motivo IS DISTINCT FROM 'titulo obtenido'
