-- Raw records with their numbers and dates read; unreadable cells are null.
SELECT
    * EXCLUDE (edad, estrato, valor_semestre, promedio, fecha_nacimiento, fecha_inicio_estudios,
               fecha_inicio_semestre, fecha_final_semestre, fecha_desercion),
    try_cast(regexp_extract(COLUMNS('^(edad|estrato|valor_semestre|promedio)$'),
                            '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE),
    try_cast(regexp_extract(COLUMNS('^fecha_'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |$)', 1) AS DATE)
FROM matriculas
