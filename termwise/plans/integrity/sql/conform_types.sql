WITH texts AS (
    UNPIVOT (
        SELECT 'carga_alumno' AS tabla, linea, length(tipo_identificacion) > 50 AS tipo_identificacion,
               length(numero_identificacion) > 100 AS numero_identificacion, length(nombre) > 150 AS nombre,
               length(telefono) > 50 AS telefono, length(direccion) > 200 AS direccion
        FROM carga_alumno
        UNION ALL BY NAME
        SELECT 'carga_hecho' AS tabla, linea, length(cantidad_materias_perdidas) > 50 AS cantidad_materias_perdidas
        FROM carga_hecho
    ) ON COLUMNS(* EXCLUDE (tabla, linea)) INTO NAME columna VALUE too_long
), measures AS (
    SELECT linea, columna, given,
           CASE WHEN columna = 'promedio_semestral' THEN try_cast(given::VARCHAR AS DECIMAL(20, 1))
                ELSE try_cast(given::VARCHAR AS DECIMAL(20, 2)) END AS rounded,
           coalesce(abs(rounded) < if(columna = 'promedio_semestral', 100, 10000000000), false) AS fits
    FROM (UNPIVOT carga_hecho ON promedio_semestral, valor_perdida_por_desercion, valor_deuda
          INTO NAME columna VALUE given)
)
SELECT tabla, linea, columna, 'too_long' AS problem, NULL::DECIMAL(12, 2) AS stored_value FROM texts WHERE too_long
UNION ALL
SELECT 'carga_hecho', linea, columna, if(fits, 'rounded', 'overflow'), if(fits, rounded, NULL)::DECIMAL(12, 2)
FROM measures
WHERE NOT fits OR rounded::VARCHAR::DOUBLE != given
