-- Every fact with its student, level, labels and known dates; null where there is none.
SELECT
    f.* EXCLUDE (activo, id_fecha_creacion, id_fecha_actualizacion),
    a.numero_identificacion, a.edad, s.semestre, s.valor,
    (SELECT etiqueta FROM d_catalogo WHERE catalogo = 'genero' AND id_valor = a.id_genero) AS genero,
    (SELECT etiqueta FROM d_catalogo WHERE catalogo = 'estrato' AND id_valor = a.id_estrato) AS estrato,
    (SELECT etiqueta FROM d_catalogo WHERE catalogo = 'ciudad' AND id_valor = a.id_ciudad) AS ciudad,
    (SELECT etiqueta FROM d_catalogo WHERE catalogo = 'ocupacion' AND id_valor = a.id_ocupacion) AS ocupacion,
    (SELECT etiqueta FROM d_catalogo WHERE catalogo = 'financiamiento' AND id_valor = a.id_financiamiento)
        AS financiamiento,
    (SELECT etiqueta FROM d_catalogo WHERE catalogo = 'carrera' AND id_valor = f.id_carrera) AS carrera,
    (SELECT etiqueta FROM d_catalogo WHERE catalogo = 'motivo' AND id_valor = f.id_motivo) AS motivo,
    (SELECT etiqueta FROM d_catalogo WHERE catalogo = 'jornada' AND id_valor = f.id_jornada) AS jornada,
    coalesce(id_fecha_desercion != 39991231, false) AS dropped,
    try_strptime(nullif(id_fecha_inicio_semestre, 39991231)::VARCHAR, '%Y%m%d')::DATE AS start_day,
    try_strptime(nullif(id_fecha_final_semestre, 39991231)::VARCHAR, '%Y%m%d')::DATE AS end_day,
    try_strptime(nullif(id_fecha_desercion, 39991231)::VARCHAR, '%Y%m%d')::DATE AS dropout_day,
    (year(start_day) * 10 + if(month(start_day) <= 6, 1, 2))::INT AS term,
    (year(start_day) * 2 + if(month(start_day) <= 6, 0, 1))::INT AS half_year
FROM f_hechomatricula f
LEFT JOIN d_alumno a USING (id_alumno)
LEFT JOIN d_semestre s USING (id_semestre)
