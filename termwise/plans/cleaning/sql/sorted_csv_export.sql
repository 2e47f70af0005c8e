-- uses: scored_records
SELECT
    row_number() OVER (ORDER BY identificacion NULLS LAST, semestre NULLS LAST, score DESC, fila) AS position,
    fila, identificacion, semestre, nombre_alumno, direccion, ciudad
FROM scored_records
