-- uses: latest_deliveries
WITH terms AS (
    SELECT *, max(if(in_arrears, NULL, semestre)) OVER (PARTITION BY identificacion ORDER BY semestre) AS last_paid
    FROM latest_deliveries
), balances AS (
    SELECT
        identificacion, semestre,
        sum(if(in_arrears, greatest(valor_semestre, 0), 0)) OVER stretch AS balance,
        count(*) FILTER (in_arrears) OVER stretch AS unpaid
    FROM terms
    WINDOW stretch AS (PARTITION BY identificacion, last_paid ORDER BY semestre)
)
SELECT identificacion, count(*) AS terms, max(semestre) AS last_level, arg_max(balance, semestre) AS debt,
       max(balance) AS peak_debt, arg_max(unpaid, semestre) AS unpaid_terms
FROM balances
GROUP BY identificacion
