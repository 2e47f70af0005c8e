WITH scored AS (
    SELECT DISTINCT
        identificacion, semestre, novedad_id, carrera, promedio, fecha_desercion,
        list_count([UNPACK(COLUMNS(* EXCLUDE (novedad_id, lote, recibido, registrado))::VARCHAR)])::INT AS score
    FROM novedades
    WHERE identificacion IS NOT NULL AND semestre IS NOT NULL
)
SELECT *, count(*) OVER enrollment AS deliveries
FROM scored
WINDOW enrollment AS (PARTITION BY identificacion, semestre)
QUALIFY row_number() OVER (enrollment ORDER BY score DESC, novedad_id) = 1
