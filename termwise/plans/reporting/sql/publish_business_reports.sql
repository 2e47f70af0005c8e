-- uses: master_view
WITH dropouts AS (SELECT * FROM master_view WHERE id_fecha_desercion != 39991231),
counts AS (
    SELECT 'Desercion_por_' || subject AS report, label, count(*) AS n
    FROM (
        UNPIVOT (
            SELECT ciudad AS "Ciudad", ocupacion AS "Ocupacion", financiamiento AS "Financiamiento",
                   motivo AS "Motivo", genero AS "Genero", estrato AS "Estrato", jornada AS "Jornada",
                   nivel_semestre::VARCHAR AS "Semestre"
            FROM dropouts
        ) ON * INTO NAME subject VALUE label)
    GROUP BY ALL
    UNION ALL
    SELECT 'Desercion_por_Edad', label, (SELECT count(*) FROM dropouts WHERE edad BETWEEN youngest AND oldest)
    FROM (VALUES ('15-20', 16, 20), ('21-25', 21, 25), ('26-30', 26, 30), ('31-40', 31, 40), ('41+', 41, 100))
        AS bands (label, youngest, oldest)
)
SELECT
    report,
    label,
    (row_number() OVER (PARTITION BY report ORDER BY
        CASE WHEN regexp_matches(report, 'Ciudad|Ocupacion|Financiamiento|Motivo') THEN -n
             WHEN report = 'Desercion_por_Semestre' THEN label::INT END, label))::INT AS position,
    n AS cantidad_desertores,
    NULL::DECIMAL(38, 2) AS valor_perdida
FROM counts
QUALIFY report != 'Desercion_por_Ciudad' OR position <= 10
UNION ALL
SELECT 'Perdida_por_Carrera', carrera, (row_number() OVER (ORDER BY loss DESC, carrera))::INT, NULL, loss
FROM (SELECT carrera, coalesce(sum(valor_perdida_por_desercion), 0) AS loss FROM dropouts GROUP BY ALL)
