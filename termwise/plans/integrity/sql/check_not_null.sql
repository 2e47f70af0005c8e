-- uses: all_students, all_facts
WITH cells AS (
    UNPIVOT (
        SELECT 'd_' || catalogo AS tabla, etiqueta IS NULL AS etiqueta FROM d_catalogo
        UNION ALL BY NAME
        SELECT 'd_fecha' AS tabla, COLUMNS(['anio', 'mes', 'dia']) IS NULL FROM d_fecha
        UNION ALL BY NAME
        SELECT 'd_semestre' AS tabla, COLUMNS(* EXCLUDE id_semestre) IS NULL FROM d_semestre
        UNION ALL BY NAME
        SELECT 'd_alumno' AS tabla, linea, COLUMNS('^numero_|creacion|actualizacion|activo') IS NULL FROM all_students
        UNION ALL BY NAME
        SELECT 'f_hechomatricula' AS tabla, linea, COLUMNS('creacion|actualizacion|activo') IS NULL FROM all_facts
    ) ON COLUMNS(* EXCLUDE (tabla, linea)) INTO NAME columna VALUE missing
)
SELECT tabla, columna, count(*) AS checked_rows, count(*) FILTER (missing) AS null_rows,
       min(linea) FILTER (missing) AS first_linea
FROM cells
GROUP BY ALL
