-- uses: enrollments
SELECT * EXCLUDE first_place, row_number() OVER (ORDER BY first_place) AS id_alumno
FROM (
    SELECT identificacion, tipo_identificacion, nombre_alumno, telefono, direccion, edad, genero, estrato, ciudad,
           ocupacion, financiamiento, fecha_nacimiento, min(place) AS first_place
    FROM enrollments
    GROUP BY ALL
)
