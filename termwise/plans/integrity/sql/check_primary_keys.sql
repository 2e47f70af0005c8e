-- uses: all_students
SELECT
    id_alumno,
    count(*) - count(linea) AS stored_rows,
    count(linea) AS pending_rows,
    count(DISTINCT struct_pack(*COLUMNS(* EXCLUDE linea))) AS variants,
    min(linea) AS first_linea
FROM all_students
GROUP BY id_alumno
HAVING count(*) > 1 OR id_alumno IS NULL
