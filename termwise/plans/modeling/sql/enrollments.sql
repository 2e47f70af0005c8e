-- uses: standardize_enrollments
SELECT *, row_number() OVER (ORDER BY identificacion, semestre, fila) AS place
FROM standardize_enrollments
WHERE identificacion IS NOT NULL
