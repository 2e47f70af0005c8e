-- uses: enrollments
SELECT DISTINCT
    strftime(fecha, '%Y%m%d')::BIGINT AS id_fecha, year(fecha)::INT AS anio, month(fecha)::INT AS mes,
    day(fecha)::INT AS dia
FROM (SELECT unnest([*COLUMNS('^fecha_')]) AS fecha FROM enrollments)
