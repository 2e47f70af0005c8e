SELECT * FROM d_alumno UNION ALL BY NAME SELECT * FROM carga_alumno
