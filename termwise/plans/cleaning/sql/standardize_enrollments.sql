-- uses: kept_records
SELECT
    fila,
    identificacion,
    coalesce(try_cast(trunc(COLUMNS(['edad', 'estrato', 'semestre'])) AS INT), -1),
    coalesce(COLUMNS(['valor_semestre', 'promedio']), 0),
    coalesce(COLUMNS('^fecha_'), DATE '3999-12-31'),
    coalesce(nullif(
        COLUMNS(['tipo_identificacion', 'nombre_alumno', 'telefono', 'direccion', 'ciudad', 'genero', 'ocupacion',
                 'financiamiento', 'jornada', 'motivo', 'carrera', 'mora', 'cantidad_materias_perdidas']),
        ''), 'sin definir')
FROM kept_records
