-- uses: cleaned_deliveries
WITH delivered AS (
    SELECT catalogo, etiqueta, min(lote) AS first_lote
    FROM (
        UNPIVOT (SELECT * REPLACE (coalesce(try_cast(trunc(estrato) AS INT), -1)::VARCHAR AS estrato)
                 FROM cleaned_deliveries)
        ON genero, estrato, ciudad, ocupacion, financiamiento, jornada, motivo, carrera
        INTO NAME catalogo VALUE etiqueta)
    GROUP BY ALL
)
SELECT catalogo, id_valor, etiqueta, NULL::INT AS first_lote FROM d_catalogo
UNION ALL
SELECT
    catalogo,
    row_number() OVER (PARTITION BY catalogo ORDER BY first_lote, etiqueta)
        + coalesce((SELECT max(id_valor) FROM d_catalogo c WHERE c.catalogo = d.catalogo), 0),
    etiqueta,
    first_lote
FROM delivered d ANTI JOIN d_catalogo USING (catalogo, etiqueta)
