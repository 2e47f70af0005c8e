-- uses: conform_types, check_foreign_keys
WITH dangling AS (
    SELECT tabla, linea
    FROM (
        UNPIVOT (SELECT 'd_alumno' AS tabla, * EXCLUDE id_alumno FROM carga_alumno
                 UNION ALL BY NAME SELECT 'f_hechomatricula' AS tabla, * FROM carga_hecho)
        ON COLUMNS('^id_') INTO NAME columna VALUE missing_key)
    SEMI JOIN check_foreign_keys USING (tabla, columna, missing_key)
), screened_students AS (
    SELECT linea, id_alumno, CASE
        WHEN id_alumno IS NULL OR numero_identificacion IS NULL OR id_fecha_creacion IS NULL
            OR id_fecha_actualizacion IS NULL OR activo IS NULL THEN 'not_null'
        WHEN linea IN (SELECT linea FROM conform_types WHERE tabla = 'carga_alumno') THEN 'type'
        WHEN linea IN (SELECT linea FROM dangling WHERE tabla = 'd_alumno') THEN 'foreign_key' END AS fault
    FROM carga_alumno
), students AS (
    SELECT linea, id_alumno, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN id_alumno IN (SELECT id_alumno FROM d_alumno)
            OR linea > min(linea) OVER (PARTITION BY id_alumno, fault) THEN 'primary_key'
        ELSE 'loaded' END AS outcome
    FROM screened_students
), facts AS (
    SELECT linea, CASE
        WHEN id_fecha_creacion IS NULL OR id_fecha_actualizacion IS NULL OR activo IS NULL THEN 'not_null'
        WHEN linea IN (SELECT linea FROM conform_types WHERE tabla = 'carga_hecho' AND problem != 'rounded') THEN 'type'
        WHEN linea IN (SELECT linea FROM dangling WHERE tabla = 'f_hechomatricula')
            OR id_alumno NOT IN (SELECT id_alumno FROM d_alumno
                                 UNION SELECT id_alumno FROM students WHERE outcome = 'loaded') THEN 'foreign_key'
        ELSE 'loaded' END AS outcome
    FROM carga_hecho
)
SELECT 'd_alumno' AS tabla, linea, outcome, if(outcome = 'loaded', id_alumno, NULL) AS loaded_key FROM students
UNION ALL
SELECT 'f_hechomatricula', linea, outcome, CASE WHEN outcome = 'loaded' THEN
    row_number() OVER (PARTITION BY outcome ORDER BY linea)
    + (SELECT coalesce(max(id_hecho), 0) FROM f_hechomatricula) END
FROM facts
