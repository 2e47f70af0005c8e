-- uses: cleaned_deliveries
WITH latest AS (
    SELECT *, identificacion::VARCHAR AS numero_identificacion
    FROM cleaned_deliveries
    WHERE identificacion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY identificacion ORDER BY novedad_id DESC) = 1
), current_versions AS (
    SELECT * FROM d_alumno WHERE activo
    QUALIFY row_number() OVER (PARTITION BY numero_identificacion ORDER BY id_alumno DESC) = 1
), known AS (
    SELECT * FROM d_catalogo WHERE etiqueta != 'sin definir'
), wanted AS (
    SELECT
        identificacion, numero_identificacion, id_alumno, [id_ciudad, id_ocupacion, id_financiamiento] AS old_keys,
        [coalesce((SELECT min(id_valor) FROM known WHERE catalogo = 'ciudad' AND etiqueta = ciudad), id_ciudad),
         coalesce((SELECT min(id_valor) FROM known WHERE catalogo = 'ocupacion' AND etiqueta = ocupacion),
                  id_ocupacion),
         coalesce((SELECT min(id_valor) FROM known WHERE catalogo = 'financiamiento' AND etiqueta = financiamiento),
                  id_financiamiento)] AS new_keys
    FROM latest LEFT JOIN current_versions USING (numero_identificacion)
), opened AS (
    SELECT * FROM wanted WHERE id_alumno IS NULL OR old_keys IS DISTINCT FROM new_keys
)
SELECT
    id_alumno, numero_identificacion, id_ciudad, id_ocupacion, id_financiamiento,
    if(closed, 20260701, id_fecha_actualizacion) AS id_fecha_actualizacion,
    activo AND NOT closed AS activo,
    if(closed, 'closed', 'unchanged') AS action
FROM (SELECT *, activo AND numero_identificacion IN (SELECT numero_identificacion FROM opened) AS closed FROM d_alumno)
UNION ALL
SELECT
    row_number() OVER (ORDER BY identificacion) + (SELECT coalesce(max(id_alumno), 0) FROM d_alumno),
    numero_identificacion, new_keys[1], new_keys[2], new_keys[3], 20260701, true, 'inserted'
FROM opened
