-- uses: enrollments
SELECT
    row_number() OVER (ORDER BY min(seen)) AS id_semestre, semestre, valor_semestre AS valor, true AS activo,
    20260701::BIGINT AS id_fecha_creacion, 20260701::BIGINT AS id_fecha_actualizacion
FROM (SELECT *, row_number() OVER (ORDER BY identificacion, semestre = -1, semestre, fila) AS seen FROM enrollments)
GROUP BY semestre, valor_semestre
