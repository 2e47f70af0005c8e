-- uses: normalize_text_columns, cleaned_deliveries
WITH usual AS (
    SELECT field, label, count(*) / sum(count(*)) OVER (PARTITION BY field) AS usual_share
    FROM (UNPIVOT normalize_text_columns ON genero, ciudad, ocupacion, financiamiento, jornada, motivo, carrera
          INTO NAME field VALUE label)
    GROUP BY field, label
), delivered AS (
    SELECT lote, field, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY lote, field) AS own_share
    FROM (UNPIVOT cleaned_deliveries ON genero, ciudad, ocupacion, financiamiento, jornada, motivo, carrera
          INTO NAME field VALUE label)
    GROUP BY lote, field, label
)
SELECT
    lote,
    field,
    sum(n)::BIGINT AS deliveries,
    100 * (1 - sum(least(own_share, coalesce(usual_share, 0)))) AS shift_pct,
    coalesce(sum(n) FILTER (usual_share IS NULL), 0)::BIGINT AS unseen_records,
    first(label ORDER BY own_share - coalesce(usual_share, 0) DESC, label) AS top_gainer
FROM delivered LEFT JOIN usual USING (field, label)
GROUP BY lote, field
