SELECT * FROM f_hechomatricula UNION ALL BY NAME SELECT * FROM carga_hecho
