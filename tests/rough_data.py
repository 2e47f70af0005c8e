"""Write dirty and empty copies of a sample folder to cover worst-case inputs. All injected defects are synthetic."""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termwise.records import DATE_FIELDS, TEXT_FIELDS

_AUDIT_COLUMNS = ("id_fecha_creacion", "id_fecha_actualizacion", "activo")

# Non-nullable columns per table. The first one is the row ID.
_NON_NULL_COLUMNS = {
    "matriculas": ("fila",),
    "novedades": ("novedad_id", "lote", "recibido"),
    "d_alumno": ("id_alumno", "numero_identificacion", *_AUDIT_COLUMNS),
    "f_hechomatricula": ("id_hecho", *_AUDIT_COLUMNS),
    "carga_alumno": ("linea",),
    "carga_hecho": ("linea",),
}
_STATIC_TABLES = ("d_catalogo", "d_fecha", "d_semestre")
_FILE_TABLES = ("libros", "archivos_csv")

_EDGE_CASE_TEXTS = [
    "",
    " ",
    "- -",
    "nan",
    "nan.0",
    "Sin definir",
    'a"b\\',
    "x\r\ny",
    "\u00a0Ñu\t",
    "Жй",
]
_RAW_EDGE_CASES = {
    **dict.fromkeys(TEXT_FIELDS, _EDGE_CASE_TEXTS),
    **dict.fromkeys(
        DATE_FIELDS,
        ["", "3999-12-31", "2021-02-30", "1500-01-01", "2020-02-29 x", " 2020-01-01"],
    ),
    "identificacion": [-5, 0, 2**63 - 1],
    "semestre": [-3, -1, 0, 40],
    "edad": ["14", "60", "60.5", "13.9", " 20.7 ", "1e1"],
    "estrato": ["-1", "-0.5", "99999999999", "2.9"],
    "valor_semestre": ["0", "-0", "0.005", "1.015", "99999999999.5"],
    "promedio": ["-0", "0", "4.25", "99.95", "."],
    "mora": [" TRUE ", "1.0", "1.00", "\t1", "t.r.u.e"],
}
_MODEL_EDGE_CASES = {
    **dict.fromkeys(
        ("id_carrera", "id_motivo", "id_semestre", "id_ciudad", "id_estrato"),
        [0, 900, 10**12],
    ),
    **dict.fromkeys(
        ("id_fecha_inicio_semestre", "id_fecha_final_semestre", "id_fecha_desercion"),
        [0, -1, 20230230, 20241301, 39991231, 20120229, 20200630, 20200701],
    ),
    **dict.fromkeys(
        ("valor_deuda", "valor_perdida_por_desercion"), ["0", "-7.50", "9999999999.99"]
    ),
    "promedio_semestral": ["0", "-1.0", "99.9"],
    "edad": [-1, 15, 16, 100, 101],
    "numero_identificacion": ["", "Ñ"],
    "telefono": ["", "🎓" * 50],
}
_SKEWED_KEYS = {
    "matriculas": "identificacion",
    "novedades": "identificacion",
    "d_alumno": "numero_identificacion",
    "f_hechomatricula": "id_alumno",
    "carga_alumno": "id_alumno",
    "carga_hecho": "id_alumno",
}


def write_dirty_copy(source: str, target: Path) -> str:
    """Write a multi-file copy with random nulls, edge-case values, duplicates and a hot key on a third of the rows."""
    rng = random.Random(7)
    for name in (*_NON_NULL_COLUMNS, *_STATIC_TABLES, *_FILE_TABLES):
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = (
            _inject_dirty_data(name, table, rng)
            if name in _NON_NULL_COLUMNS
            else table.to_pylist()
        )
        if name == "d_catalogo":
            rows += [{**row, "id_valor": 900} for row in rows if row["id_valor"] == 1]
        rng.shuffle(rows)
        folder = target / f"{name}.parquet"
        folder.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                folder / f"part-{part}.parquet",
            )
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    """Write a copy with the static dimensions unchanged and every other table empty."""
    for name in (*_NON_NULL_COLUMNS, *_STATIC_TABLES, *_FILE_TABLES):
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            table if name in _STATIC_TABLES else table.slice(0, 0),
            target / f"{name}.parquet",
        )
    return str(target)


def _inject_dirty_data(name: str, table: pa.Table, rng: random.Random) -> list[dict]:
    rows, id_col, skew_col = (
        table.to_pylist(),
        _NON_NULL_COLUMNS[name][0],
        _SKEWED_KEYS[name],
    )
    edge_cases = (
        _RAW_EDGE_CASES if name in ("matriculas", "novedades") else _MODEL_EDGE_CASES
    )
    rows = list({row[id_col]: row for row in rows}.values())
    hot_key = next(row[skew_col] for row in rows if row[skew_col] is not None)
    for row in rows:
        if rng.random() < 1 / 3:
            row[skew_col] = hot_key
        for field in table.schema:
            if field.name in edge_cases and rng.random() < 0.04:
                row[field.name] = _cast_value(
                    rng.choice(edge_cases[field.name]), field.type
                )
            elif field.name not in _NON_NULL_COLUMNS[name] and rng.random() < 0.04:
                row[field.name] = None
    use_exact_duplicates = name == "novedades"
    duplicates = rng.sample(rows, len(rows) // 10)
    return rows + [
        row if use_exact_duplicates else {**row, id_col: row[id_col] + 10**15}
        for row in duplicates
    ]


def _cast_value(value, data_type: pa.DataType):
    return (
        Decimal(value)
        if pa.types.is_decimal(data_type)
        else float(value) if pa.types.is_floating(data_type) else value
    )
