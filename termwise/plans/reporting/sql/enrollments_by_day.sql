SELECT printf('%d-%02d-%02d', anio, mes, dia) AS fecha, count(*) AS cantidad
FROM f_hechomatricula JOIN d_fecha ON id_fecha = id_fecha_inicio_semestre
GROUP BY anio, mes, dia
