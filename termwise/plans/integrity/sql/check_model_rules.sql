-- uses: described_facts
SELECT 'current_versions' AS rule, numero_identificacion AS offender
FROM d_alumno GROUP BY numero_identificacion HAVING count(*) FILTER (activo) != 1
UNION
SELECT 'repeated_level', numero_identificacion
FROM described_facts WHERE numero_identificacion IS NOT NULL AND semestre != -1
GROUP BY numero_identificacion, semestre HAVING count(*) > 1
UNION
SELECT 'charged_twice', numero_identificacion
FROM described_facts WHERE numero_identificacion IS NOT NULL AND valor_perdida_por_desercion > 0
GROUP BY numero_identificacion HAVING count(*) > 1
UNION
SELECT 'loss_without_dropout', id_hecho::VARCHAR
FROM described_facts WHERE valor_perdida_por_desercion > 0 AND NOT dropped
UNION
SELECT 'ends_before_start', id_hecho::VARCHAR
FROM described_facts WHERE end_day < start_day
UNION
SELECT 'dropout_outside_term', id_hecho::VARCHAR
FROM described_facts WHERE dropout_day < start_day OR dropout_day > end_day
