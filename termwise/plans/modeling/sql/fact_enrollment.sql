-- uses: profiles, dim_lookups, dim_semester, running_debt, projected_loss
SELECT
    place AS id_hecho,
    id_alumno,
    (SELECT id_valor FROM dim_lookups WHERE catalogo = 'carrera' AND etiqueta = carrera) AS id_carrera,
    id_semestre,
    (SELECT id_valor FROM dim_lookups WHERE catalogo = 'motivo' AND etiqueta = motivo) AS id_motivo,
    (SELECT id_valor FROM dim_lookups WHERE catalogo = 'jornada' AND etiqueta = jornada) AS id_jornada,
    strftime(fecha_inicio_estudios, '%Y%m%d')::BIGINT AS id_fecha_inicio_estudios,
    strftime(fecha_desercion, '%Y%m%d')::BIGINT AS id_fecha_desercion,
    strftime(fecha_inicio_semestre, '%Y%m%d')::BIGINT AS id_fecha_inicio_semestre,
    strftime(fecha_final_semestre, '%Y%m%d')::BIGINT AS id_fecha_final_semestre,
    promedio AS promedio_semestral,
    cantidad_materias_perdidas, valor_perdida_por_desercion, valor_deuda,
    id_fecha_creacion, id_fecha_actualizacion, activo
FROM enrollments e
NATURAL JOIN profiles
JOIN running_debt USING (fila)
JOIN projected_loss USING (fila)
JOIN dim_semester s ON s.semestre = e.semestre AND s.valor = e.valor_semestre
