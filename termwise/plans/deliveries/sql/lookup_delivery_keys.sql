-- uses: cleaned_deliveries
WITH resolved AS (
    SELECT
        novedad_id,
        (SELECT max(id_alumno) FROM d_alumno WHERE activo AND numero_identificacion = identificacion::VARCHAR)
            AS id_alumno,
        (SELECT min(id_valor) FROM d_catalogo WHERE catalogo = 'carrera' AND etiqueta = carrera) AS id_carrera,
        (SELECT min(id_semestre) FROM d_semestre s
         WHERE s.semestre = coalesce(d.semestre, -1) AND s.valor::DOUBLE = greatest(d.valor_semestre, 0))
            AS id_semestre,
        (SELECT min(id_valor) FROM d_catalogo WHERE catalogo = 'motivo' AND etiqueta = motivo) AS id_motivo,
        (SELECT min(id_valor) FROM d_catalogo WHERE catalogo = 'jornada' AND etiqueta = jornada) AS id_jornada
    FROM cleaned_deliveries d
)
SELECT novedad_id, coalesce(COLUMNS('^id_'), 0), (5 - list_count([*COLUMNS('^id_')]))::INT AS unresolved
FROM resolved
