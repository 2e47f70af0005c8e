-- uses: typed_records
SELECT
    fila,
    nullif(regexp_replace(telefono, '\.0$', ''), 'nan') AS telefono,
    CASE WHEN edad BETWEEN 14 AND 60 THEN trunc(edad)::INT ELSE -1 END AS edad,
    coalesce(try_cast(trunc(estrato) AS INT), -1) AS estrato,
    coalesce(semestre, -1) AS semestre,
    CASE WHEN valor_semestre > 0 THEN valor_semestre ELSE 0 END AS valor_semestre,
    coalesce(promedio, 0) AS promedio,
    coalesce(lower(trim(mora, ' ')) IN ('true', '1', '1.0'), false) AS mora,
    coalesce(COLUMNS('^fecha_'), DATE '3999-12-31')
FROM typed_records
