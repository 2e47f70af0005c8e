WITH details AS (
    SELECT fila, identificacion, tipo_identificacion, nombre_alumno, telefono, direccion, ciudad, genero,
           fecha_nacimiento
    FROM matriculas
), filled AS (
    SELECT
        fila,
        identificacion,
        coalesce(
            last_value(COLUMNS(* EXCLUDE (fila, identificacion)) IGNORE NULLS) OVER (student ROWS UNBOUNDED PRECEDING),
            first_value(COLUMNS(* EXCLUDE (fila, identificacion)) IGNORE NULLS)
                OVER (student ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
        list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS present
    FROM details
    WINDOW student AS (PARTITION BY identificacion, CASE WHEN identificacion IS NULL THEN fila END ORDER BY fila)
)
SELECT * EXCLUDE present, (list_count([UNPACK(COLUMNS(* EXCLUDE present)::VARCHAR)]) - present)::INT AS filled_cells
FROM filled
