SELECT 'carreras' AS filtro, etiqueta AS valor, (row_number() OVER (ORDER BY etiqueta))::INT AS position
FROM (SELECT DISTINCT etiqueta FROM d_catalogo WHERE catalogo = 'carrera')
UNION ALL
SELECT 'semestres', semestre::VARCHAR, (row_number() OVER (ORDER BY semestre))::INT
FROM (SELECT DISTINCT semestre FROM d_semestre)
