-- uses: histories
WITH labels AS (
    FROM histories UNPIVOT INCLUDE NULLS (to_label FOR attribute IN (financiamiento, ocupacion, estrato))
), steps AS (
    SELECT *, lag(to_label) OVER (PARTITION BY numero_identificacion, attribute ORDER BY semestre) AS from_label
    FROM labels
)
SELECT attribute, from_label, to_label, count(*) AS pairs, count(*) FILTER (dropped) AS dropouts,
       100 * dropouts / pairs AS dropout_rate
FROM steps
WHERE from_label IS NOT NULL AND to_label IS NOT NULL
GROUP BY attribute, from_label, to_label
