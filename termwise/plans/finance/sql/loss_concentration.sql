-- uses: described_facts
SELECT
    numero_identificacion, loss,
    row_number() OVER ranking AS position,
    sum(loss) OVER ranking AS cumulative_loss,
    100 * cumulative_loss::DOUBLE / (sum(loss) OVER ())::DOUBLE AS cumulative_pct
FROM (
    SELECT numero_identificacion, sum(valor_perdida_por_desercion) AS loss
    FROM described_facts
    WHERE dropped AND numero_identificacion IS NOT NULL
    GROUP BY ALL
)
WHERE loss > 0
WINDOW ranking AS (ORDER BY loss DESC, numero_identificacion)
