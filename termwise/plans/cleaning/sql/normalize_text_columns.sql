WITH folded AS (
    SELECT
        fila,
        strip_accents(lower(regexp_replace(
            COLUMNS(['tipo_identificacion', 'nombre_alumno', 'telefono', 'direccion', 'ciudad', 'genero', 'ocupacion',
                     'financiamiento', 'jornada', 'motivo', 'carrera', 'mora', 'cantidad_materias_perdidas']),
            '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
    FROM matriculas
)
SELECT
    fila,
    coalesce(nullif(direccion, ''), 'sin definir') AS direccion,
    coalesce(nullif(regexp_replace(COLUMNS(* EXCLUDE (fila, direccion)), '[^a-z0-9\t-\r\x1c-\x1f\x85\pZ]', '', 'g'),
                    ''), 'sin definir')
FROM folded
