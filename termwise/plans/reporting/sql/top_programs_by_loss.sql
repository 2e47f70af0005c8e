-- uses: publish_business_reports
SELECT label AS carrera, position, valor_perdida AS valor_perdida_por_desercion
FROM publish_business_reports
WHERE report = 'Perdida_por_Carrera' AND position <= 10
