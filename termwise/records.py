"""Schemas, field groups and missing-value sentinels for raw enrollment records."""

from datetime import date

from pyspark.sql import DataFrame

STUDENT_COL = "identificacion"
LEVEL_COL = "semestre"
ROW_COL = "fila"
ENROLLMENT_KEY = (STUDENT_COL, LEVEL_COL)

# Fields of an enrollment record (one student at one semester level), in source file order.
RAW_FIELDS = (
    "identificacion",
    "tipo_identificacion",
    "nombre_alumno",
    "telefono",
    "direccion",
    "ciudad",
    "genero",
    "fecha_nacimiento",
    "edad",
    "estrato",
    "ocupacion",
    "financiamiento",
    "jornada",
    "motivo",
    "carrera",
    "semestre",
    "valor_semestre",
    "promedio",
    "mora",
    "cantidad_materias_perdidas",
    "fecha_inicio_estudios",
    "fecha_inicio_semestre",
    "fecha_final_semestre",
    "fecha_desercion",
)
KEY_TYPES = {STUDENT_COL: "bigint", LEVEL_COL: "int"}
STRING_FIELDS = tuple(name for name in RAW_FIELDS if name not in KEY_TYPES)
NUMBER_FIELDS = ("edad", "estrato", "valor_semestre", "promedio")
DATE_FIELDS = tuple(name for name in RAW_FIELDS if name.startswith("fecha_"))
TEXT_FIELDS = tuple(
    name for name in STRING_FIELDS if name not in NUMBER_FIELDS + DATE_FIELDS
)

# These describe the student rather than the term, so missing values can be filled from the student's other records.
PERSONAL_FIELDS = (
    "tipo_identificacion",
    "nombre_alumno",
    "telefono",
    "direccion",
    "ciudad",
    "genero",
    "fecha_nacimiento",
)

# Prefix for source columns outside the raw schema, when they are retained.
EXTRA_PREFIX = "extra_"

# Strings that represent null in workbooks and CSV extracts.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")

# Sentinels that replace missing values from standardization onwards.
UNKNOWN_TEXT = "sin definir"
UNKNOWN_NUMBER = -1
NO_DATE = date(3999, 12, 31)
NO_DATE_KEY = 39991231
UNRESOLVED_KEY = 0

STANDARDIZED_TYPES = {
    **dict.fromkeys(RAW_FIELDS, "string"),
    **KEY_TYPES,
    **dict.fromkeys(DATE_FIELDS, "date"),
    "edad": "int",
    "estrato": "int",
    "valor_semestre": "double",
    "promedio": "double",
}

RAW_SCHEMA = ", ".join(f"{name} {KEY_TYPES.get(name, 'string')}" for name in RAW_FIELDS)
RAW_TEXT_SCHEMA = ", ".join(f"{name} string" for name in RAW_FIELDS)
STANDARDIZED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in STANDARDIZED_TYPES.items()
)
DELIVERY_SCHEMA = f"novedad_id bigint, lote int, recibido timestamp, registrado timestamp, {RAW_SCHEMA}"
UPLOAD_SCHEMA = "libro_id bigint, nombre string, subido timestamp, contenido binary"


def get_extra_fields(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name.startswith(EXTRA_PREFIX)]


def require_raw_fields(records: DataFrame) -> None:
    """Raise ``ValueError`` if ``records`` is missing the row order column or any raw field."""
    columns = set(records.columns)
    missing = [name for name in (ROW_COL, *RAW_FIELDS) if name not in columns]
    if missing:
        raise ValueError(
            f"Raw enrollment records lack these columns: {', '.join(missing)}"
        )
