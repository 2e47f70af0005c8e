-- uses: enrollments
WITH labels AS (
    UNPIVOT (SELECT * REPLACE (estrato::VARCHAR AS estrato) FROM enrollments)
    ON genero, estrato, ciudad, ocupacion, financiamiento, jornada, motivo, carrera
    INTO NAME catalogo VALUE etiqueta
)
SELECT
    catalogo,
    row_number() OVER (
        PARTITION BY catalogo ORDER BY CASE WHEN catalogo = 'estrato' THEN etiqueta::INT END, etiqueta) AS id_valor,
    etiqueta
FROM (SELECT DISTINCT catalogo, etiqueta FROM labels)
