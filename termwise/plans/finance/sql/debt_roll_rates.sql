-- uses: arrears_spells
WITH owed AS (
    SELECT
        valor_deuda,
        (row_number() OVER (PARTITION BY numero_identificacion, from_level ORDER BY semestre))::INT AS terms_in_debt,
        if(semestre < to_level, 'carried', outcome) AS fate
    FROM histories JOIN arrears_spells USING (numero_identificacion)
    WHERE semestre BETWEEN from_level AND to_level
)
SELECT
    terms_in_debt,
    count(*) AS balances,
    sum(valor_deuda) AS debt,
    count(*) FILTER (fate = 'cleared') AS paid,
    count(*) FILTER (fate = 'carried') AS carried,
    count(*) FILTER (fate = 'dropped') AS dropped,
    count(*) FILTER (fate = 'open') AS undecided,
    100 * paid / nullif(balances - undecided, 0) AS cure_pct
FROM owed
GROUP BY terms_in_debt
