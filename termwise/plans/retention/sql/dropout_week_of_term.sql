-- uses: described_facts
WITH weeks AS (
    SELECT motivo, if(dropout_day < start_day, 0, (dropout_day - start_day) // 7 + 1)::INT AS week, count(*) AS dropouts
    FROM described_facts
    WHERE motivo IS NOT NULL AND start_day IS NOT NULL AND dropout_day IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * sum(dropouts) OVER (reason ORDER BY week) / sum(dropouts) OVER reason AS cumulative_pct
FROM weeks
WINDOW reason AS (PARTITION BY motivo)
