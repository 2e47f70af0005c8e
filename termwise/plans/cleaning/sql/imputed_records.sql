-- uses: repaired_records
SELECT
    * EXCLUDE (tipo_identificacion, nombre_alumno, telefono, direccion, ciudad, genero, fecha_nacimiento),
    coalesce(
        last_value(COLUMNS('^(tipo_identificacion|nombre_alumno|telefono|direccion|ciudad|genero|fecha_nacimiento)$')
                   IGNORE NULLS) OVER (student ROWS UNBOUNDED PRECEDING),
        first_value(COLUMNS('^(tipo_identificacion|nombre_alumno|telefono|direccion|ciudad|genero|fecha_nacimiento)$')
                    IGNORE NULLS) OVER (student ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
FROM repaired_records
WINDOW student AS (PARTITION BY identificacion, CASE WHEN identificacion IS NULL THEN fila END ORDER BY fila)
