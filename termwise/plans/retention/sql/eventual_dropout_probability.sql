-- uses: histories
WITH RECURSIVE states AS (
    SELECT *, coalesce(carrera, 'sin definir') AS program, program || '@' || semestre AS state FROM histories
), steps AS (
    SELECT program, semestre, state, CASE WHEN dropped THEN 'dropout' ELSE coalesce(
        lead(state) OVER (PARTITION BY numero_identificacion ORDER BY semestre),
        CASE WHEN motivo = 'titulo obtenido' THEN 'graduation' END) END AS target
    FROM states
), transitions AS (
    SELECT state, target, count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM steps
    WHERE target IS NOT NULL
    GROUP BY state, target
), walks AS (
    SELECT * FROM transitions
    UNION ALL
    SELECT w.state, t.target, sum(w.chance * t.chance)
    FROM walks w JOIN transitions t ON t.state = w.target
    GROUP BY ALL
)
SELECT
    program AS carrera, semestre, moves,
    (SELECT coalesce(sum(chance), 0) FROM walks WHERE state = s.state AND target = 'dropout') AS p_dropout,
    (SELECT coalesce(sum(chance), 0) FROM walks WHERE state = s.state AND target = 'graduation') AS p_graduate
FROM (SELECT program, semestre, state, count(target) AS moves FROM steps GROUP BY ALL) s
