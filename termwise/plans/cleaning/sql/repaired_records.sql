-- uses: typed_records
SELECT * REPLACE (
    nullif(regexp_replace(telefono, '\.0$', ''), 'nan') AS telefono,
    regexp_replace(mora, '\.0$', '') AS mora,
    CASE WHEN edad BETWEEN 14 AND 60 THEN edad END AS edad,
    CASE WHEN valor_semestre > 0 THEN valor_semestre END AS valor_semestre)
FROM typed_records
