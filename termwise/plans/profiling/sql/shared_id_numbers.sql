-- uses: typed_records
WITH records AS (
    SELECT identificacion, semestre, nullif(fecha_nacimiento, DATE '3999-12-31') AS birth FROM typed_records
), main AS (
    SELECT identificacion, birth AS main_birth_date
    FROM records
    WHERE birth IS NOT NULL
    GROUP BY identificacion, birth
    QUALIFY row_number() OVER (PARTITION BY identificacion ORDER BY count(*) DESC, birth) = 1
)
SELECT
    identificacion, main_birth_date,
    count(DISTINCT birth) AS birth_dates,
    count(*) FILTER (birth != main_birth_date) AS other_rows,
    count(*) AS records,
    count(*) - count(DISTINCT [semestre]) AS lost_to_dedup
FROM records JOIN main USING (identificacion)
GROUP BY identificacion, main_birth_date
HAVING birth_dates > 1
