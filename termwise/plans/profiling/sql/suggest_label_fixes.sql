-- uses: normalize_text_columns
WITH labels AS (
    SELECT catalogo, label, count(*) AS records
    FROM (UNPIVOT normalize_text_columns ON genero, ciudad, ocupacion, financiamiento, jornada, motivo, carrera
          INTO NAME catalogo VALUE label)
    GROUP BY ALL
)
SELECT l.catalogo, label, records, etiqueta AS suggestion,
       levenshtein(replace(label, chr(160), '_'), etiqueta)::INT AS distance
FROM labels l
-- This levenshtein counts bytes, so the no-break space is swapped for a one-byte stand-in.
LEFT JOIN d_catalogo c ON c.catalogo = l.catalogo AND levenshtein(replace(label, chr(160), '_'), etiqueta) <= 2
QUALIFY row_number() OVER (PARTITION BY l.catalogo, label ORDER BY distance, etiqueta) = 1
    AND distance IS DISTINCT FROM 0
