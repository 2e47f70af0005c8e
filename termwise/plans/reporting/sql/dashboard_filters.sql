SELECT carrera, unnest((SELECT list(semestre) FROM (SELECT semestre FROM d_semestre UNION SELECT NULL))) AS semestre
FROM (SELECT etiqueta AS carrera FROM d_catalogo WHERE catalogo = 'carrera' UNION SELECT NULL)
