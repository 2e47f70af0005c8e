SELECT *, list_count([UNPACK(COLUMNS(* EXCLUDE fila)::VARCHAR)])::INT AS score
FROM matriculas
