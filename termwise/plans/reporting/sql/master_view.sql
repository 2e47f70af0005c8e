-- uses: described_facts
SELECT id_hecho, numero_identificacion, edad, genero, estrato, ciudad, ocupacion, financiamiento, carrera,
       semestre AS nivel_semestre, motivo, jornada, valor_perdida_por_desercion, id_fecha_desercion
FROM described_facts
WHERE COLUMNS(['genero', 'estrato', 'ciudad', 'ocupacion', 'financiamiento', 'carrera', 'semestre', 'motivo',
               'jornada']) IS NOT NULL
