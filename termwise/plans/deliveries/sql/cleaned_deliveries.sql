-- Each delivery once, with its labels cleaned and its numbers and dropout date read.
SELECT DISTINCT
    novedad_id, lote, registrado, identificacion, semestre,
    coalesce(nullif(regexp_replace(strip_accents(lower(regexp_replace(
        COLUMNS(['genero', 'ciudad', 'ocupacion', 'financiamiento', 'jornada', 'motivo', 'carrera']),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))),
        '[^a-z0-9\t-\r\x1c-\x1f\x85\pZ]', '', 'g'), ''), 'sin definir'),
    try_cast(regexp_extract(COLUMNS(['edad', 'estrato', 'valor_semestre']),
                            '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE),
    try_cast(regexp_extract(fecha_desercion, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |$)', 1) AS DATE) AS dropout_day,
    coalesce(dropout_day != DATE '3999-12-31', false) AS dropped,
    coalesce(lower(trim(mora, ' ')) IN ('true', '1', '1.0'), false) AS in_arrears,
    coalesce(recibido > registrado + INTERVAL 168 HOUR, false) AS is_late
FROM novedades
