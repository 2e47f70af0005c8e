-- uses: enrollments
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY identificacion ORDER BY semestre) - row_number() OVER (
            PARTITION BY identificacion, estrato, ciudad, ocupacion, financiamiento ORDER BY semestre) AS island
    FROM enrollments
    WHERE semestre != -1
), runs AS (
    SELECT identificacion, estrato, ciudad, ocupacion, financiamiento, island,
           min(semestre) AS from_level, max(semestre) AS to_level, count(*) AS terms
    FROM islands
    GROUP BY ALL
)
SELECT
    * EXCLUDE island,
    (row_number() OVER (PARTITION BY identificacion ORDER BY from_level))::INT AS version_no,
    to_level = max(to_level) OVER (PARTITION BY identificacion) AS is_current
FROM runs
