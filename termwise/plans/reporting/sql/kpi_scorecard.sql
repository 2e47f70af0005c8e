-- uses: dashboard_kpis
SELECT
    s.carrera,
    s.semestre,
    avg(valor) FILTER (kpi = 1) AS mean_rate,
    CASE WHEN mean_rate <= 15 + 1e-9 THEN 'CUMPLE' ELSE 'ALERTA' END AS rate_status,
    max(total_unidades) AS impact,
    least(100 * impact::DOUBLE / 50000000, 100) AS impact_pct,
    CASE WHEN impact <= 50000000 THEN 'CUMPLE' ELSE 'ALERTA' END AS impact_status,
    max(valor) FILTER (kpi = 3) AS max_risk,
    CASE WHEN max_risk > 20 THEN 'ALERTA' ELSE 'CUMPLE' END AS risk_status
FROM dashboard_summary s
JOIN dashboard_kpis k ON s.carrera IS NOT DISTINCT FROM k.carrera AND s.semestre IS NOT DISTINCT FROM k.semestre
GROUP BY s.carrera, s.semestre
