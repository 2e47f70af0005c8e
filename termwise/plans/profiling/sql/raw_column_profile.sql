WITH cells AS (
    FROM (SELECT * EXCLUDE (identificacion, semestre) FROM matriculas)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE fila)))
), commonest AS (
    SELECT field, cell AS top_value, count(*) AS top_count
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY field, cell
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, cell) = 1
)
SELECT
    field, top_value, top_count,
    count(*) - count(cell) AS null_cells,
    count(DISTINCT cell) AS distinct_values,
    count(*) FILTER (regexp_full_match(cell, ' *-?[0-9]+(\.[0-9]+)? *')) AS numbers,
    count(try_cast(regexp_extract(cell, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |$)', 1) AS DATE)) AS dates,
    max(length(cell))::INT AS max_length,
    CASE count(cell) WHEN 0 THEN 'empty' WHEN numbers THEN 'number' WHEN dates THEN 'date' ELSE 'text' END
        AS inferred_type
FROM cells LEFT JOIN commonest USING (field)
GROUP BY field, top_value, top_count
