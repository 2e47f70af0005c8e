-- uses: imputed_records
-- The most complete record of each enrollment, with its text cleaned but no sentinels yet.
WITH best AS (
    SELECT * FROM (
        SELECT *, list_count([UNPACK(COLUMNS(* EXCLUDE fila)::VARCHAR)]) AS score FROM imputed_records)
    QUALIFY row_number() OVER (PARTITION BY identificacion, semestre ORDER BY score DESC, fila) = 1
), folded AS (
    SELECT
        fila, identificacion, semestre, edad, estrato, valor_semestre, promedio, COLUMNS('^fecha_'),
        strip_accents(lower(regexp_replace(
            COLUMNS(['tipo_identificacion', 'nombre_alumno', 'telefono', 'direccion', 'ciudad', 'genero', 'ocupacion',
                     'financiamiento', 'jornada', 'motivo', 'carrera', 'mora', 'cantidad_materias_perdidas']),
            '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
    FROM best
)
SELECT
    fila, identificacion, semestre, edad, estrato, valor_semestre, promedio, COLUMNS('^fecha_'), direccion,
    regexp_replace(
        COLUMNS(['tipo_identificacion', 'nombre_alumno', 'telefono', 'ciudad', 'genero', 'ocupacion',
                 'financiamiento', 'jornada', 'motivo', 'carrera', 'mora', 'cantidad_materias_perdidas']),
        '[^a-z0-9\t-\r\x1c-\x1f\x85\pZ]', '', 'g')
FROM folded
