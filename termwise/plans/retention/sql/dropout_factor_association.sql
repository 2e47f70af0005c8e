-- uses: master_view
WITH observed AS (
    SELECT attribute, category, coalesce(id_fecha_desercion != 39991231, false) AS dropped
    FROM (UNPIVOT (SELECT * REPLACE (nivel_semestre::VARCHAR AS nivel_semestre) FROM master_view)
          ON genero, estrato, ciudad, ocupacion, financiamiento, jornada, carrera, nivel_semestre
          INTO NAME attribute VALUE category)
), cells AS (
    SELECT attribute, category, unnest([true, false]) AS outcome,
           unnest([count(*) FILTER (dropped), count(*) FILTER (NOT dropped)]) AS n
    FROM observed
    GROUP BY attribute, category
), expectations AS (
    SELECT *, sum(n) OVER (PARTITION BY attribute, category) * sum(n) OVER (PARTITION BY attribute, outcome)
        / sum(n) OVER (PARTITION BY attribute) AS expected
    FROM cells
)
SELECT
    attribute,
    sum(n)::BIGINT AS observations,
    count(DISTINCT category) AS categories,
    CASE WHEN categories > 1 AND min(expected) > 0 THEN sum((n - expected) ** 2 / expected) END AS chi_square,
    sqrt(chi_square / observations) AS cramers_v
FROM expectations
GROUP BY attribute
