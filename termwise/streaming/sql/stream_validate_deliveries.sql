-- uses: cleaned_deliveries
SELECT DISTINCT
    novedad_id,
    CASE WHEN raw.identificacion IS NULL THEN 'no_student'
         WHEN raw.semestre IS NULL THEN 'no_level'
         WHEN raw.fecha_desercion IS NOT NULL AND dropout_day IS NULL THEN 'bad_dropout_date'
         ELSE 'accepted' END AS verdict,
    raw.edad IS NOT NULL AND (cleaned.edad BETWEEN 14 AND 60) IS NOT TRUE AS bad_age,
    raw.valor_semestre IS NOT NULL AND (cleaned.valor_semestre > 0) IS NOT TRUE AS bad_tuition,
    is_late AS late
FROM novedades raw JOIN cleaned_deliveries cleaned USING (novedad_id)
