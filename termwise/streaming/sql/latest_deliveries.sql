-- uses: cleaned_deliveries
SELECT *
FROM cleaned_deliveries
WHERE identificacion IS NOT NULL AND semestre IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY identificacion, semestre ORDER BY registrado DESC NULLS LAST, novedad_id DESC) = 1
