-- uses: all_students, all_facts
WITH used AS (
    SELECT 'd_alumno' AS tabla, columna, used_key
    FROM (UNPIVOT all_students ON id_genero, id_estrato, id_ciudad, id_ocupacion, id_financiamiento, id_fecha_nacimiento
          INTO NAME columna VALUE used_key)
    UNION ALL
    SELECT 'f_hechomatricula', columna, used_key
    FROM (UNPIVOT all_facts ON id_alumno, id_carrera, id_semestre, id_motivo, id_jornada, id_fecha_inicio_estudios,
                               id_fecha_desercion, id_fecha_inicio_semestre, id_fecha_final_semestre
          INTO NAME columna VALUE used_key)
), offered (prefix, offered_key) AS (
    SELECT 'id_' || catalogo, id_valor FROM d_catalogo
    UNION ALL SELECT 'id_fecha', id_fecha FROM d_fecha
    UNION ALL SELECT 'id_semestre', id_semestre FROM d_semestre
    UNION ALL SELECT 'id_alumno', id_alumno FROM all_students
)
SELECT tabla, columna, used_key AS missing_key, count(*) AS bad_rows
FROM used ANTI JOIN offered ON offered_key = used_key AND starts_with(columna, prefix)
GROUP BY ALL
