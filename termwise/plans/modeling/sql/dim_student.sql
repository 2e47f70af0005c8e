-- uses: profiles, dim_lookups
SELECT
    id_alumno, tipo_identificacion, identificacion::VARCHAR AS numero_identificacion, nombre_alumno AS nombre,
    telefono, direccion, edad,
    (SELECT id_valor FROM dim_lookups WHERE catalogo = 'genero' AND etiqueta = genero) AS id_genero,
    (SELECT id_valor FROM dim_lookups WHERE catalogo = 'estrato' AND etiqueta = estrato::VARCHAR) AS id_estrato,
    (SELECT id_valor FROM dim_lookups WHERE catalogo = 'ciudad' AND etiqueta = ciudad) AS id_ciudad,
    (SELECT id_valor FROM dim_lookups WHERE catalogo = 'ocupacion' AND etiqueta = ocupacion) AS id_ocupacion,
    (SELECT id_valor FROM dim_lookups WHERE catalogo = 'financiamiento' AND etiqueta = financiamiento)
        AS id_financiamiento,
    strftime(fecha_nacimiento, '%Y%m%d')::BIGINT AS id_fecha_nacimiento,
    20260701::BIGINT AS id_fecha_creacion,
    20260701::BIGINT AS id_fecha_actualizacion,
    id_alumno = max(id_alumno) OVER (PARTITION BY identificacion) AS activo
FROM profiles
