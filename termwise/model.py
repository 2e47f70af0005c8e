"""Schemas of the twelve warehouse tables, shared by table creation, file reading and constraint validation."""

from dataclasses import dataclass
from datetime import date

DIM_DATE = "d_fecha"
DIM_SEMESTER = "d_semestre"
DIM_STUDENT = "d_alumno"
FACT_ENROLLMENT = "f_hechomatricula"

PERSON_ID_COLUMN = "numero_identificacion"
GRADE_COLUMN = "promedio_semestral"
LOSS_COLUMN = "valor_perdida_por_desercion"
DEBT_COLUMN = "valor_deuda"
GRADUATED = "titulo obtenido"

# Written to the audit columns unless the caller passes a run date. Fixed so that reruns are deterministic.
DEFAULT_RUN_DATE = date(2026, 7, 1)

STUDENT_LOOKUPS = ("genero", "estrato", "ciudad", "ocupacion", "financiamiento")
FACT_LOOKUPS = ("jornada", "motivo", "carrera")
LOOKUPS = STUDENT_LOOKUPS + FACT_LOOKUPS
TEXT_LOOKUPS = tuple(name for name in LOOKUPS if name != "estrato")

# The eight lookup tables may also be stored in a single consolidated table.
DIM_CATALOG = "d_catalogo"
CATALOG_SCHEMA = "id_valor bigint, catalogo string, etiqueta string"


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    ``limit`` is the maximum string length in code points, ``parent`` the table that a foreign key
    references, ``default`` the value used when a file omits the column, and ``synonym`` an alias
    that files and SQL may use for the column.
    """

    name: str
    type: str
    required: bool = False
    limit: int | None = None
    parent: str | None = None
    default: int | None = None
    synonym: str | None = None

    @property
    def is_decimal(self) -> bool:
        return self.type.startswith("decimal")

    @property
    def sql_type(self) -> str:
        return f"varchar({self.limit})" if self.limit else self.type


@dataclass(frozen=True)
class Table:
    """A warehouse table. Its first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def unrounded_schema(self) -> str:
        """Return the pre-load schema, in which decimal measures are still doubles."""
        return ", ".join(
            f"{field.name} {'double' if field.is_decimal else field.type}"
            for field in self.fields
        )


def _lookup_table(name: str, label_alias: str, max_length: int) -> Table:
    label = Field(
        "etiqueta", "string", required=True, limit=max_length, synonym=label_alias
    )
    return Table(f"d_{name}", (Field(f"id_{name}", "bigint"), label))


def _foreign_key_field(name: str) -> Field:
    return Field(f"id_{name}", "bigint", parent=f"d_{name}")


def _date_key_field(role: str) -> Field:
    return Field(f"id_fecha_{role}", "bigint", parent=DIM_DATE)


_AUDIT_FIELDS = (
    Field("id_fecha_creacion", "bigint", required=True),
    Field("id_fecha_actualizacion", "bigint", required=True),
    Field("activo", "boolean", required=True),
)

# Tables in dependency order, parents first. Each lookup takes its name, label alias and maximum label length.
_TABLE_DEFINITIONS = (
    _lookup_table("genero", "nombre", 50),
    _lookup_table("estrato", "descripcion", 50),
    _lookup_table("ciudad", "nombre", 100),
    _lookup_table("ocupacion", "descripcion", 100),
    _lookup_table("financiamiento", "nombre_financiamiento", 100),
    _lookup_table("jornada", "tipo", 50),
    _lookup_table("motivo", "tipo", 100),
    _lookup_table("carrera", "nombre", 150),
    Table(
        DIM_DATE,
        (
            Field("id_fecha", "bigint"),
            Field("anio", "int", required=True),
            Field("mes", "int", required=True),
            Field("dia", "int", required=True),
        ),
    ),
    Table(
        DIM_SEMESTER,
        (
            Field("id_semestre", "bigint"),
            Field("semestre", "int", required=True),
            Field("valor", "decimal(12,2)", required=True),
            *_AUDIT_FIELDS,
        ),
    ),
    Table(
        DIM_STUDENT,
        (
            Field("id_alumno", "bigint"),
            Field("tipo_identificacion", "string", limit=50),
            Field(PERSON_ID_COLUMN, "string", required=True, limit=100),
            Field("nombre", "string", limit=150),
            Field("telefono", "string", limit=50),
            Field("direccion", "string", limit=200),
            Field("edad", "int"),
            *map(_foreign_key_field, STUDENT_LOOKUPS),
            _date_key_field("nacimiento"),
            *_AUDIT_FIELDS,
        ),
    ),
    Table(
        FACT_ENROLLMENT,
        (
            Field("id_hecho", "bigint"),
            *map(
                _foreign_key_field,
                ("alumno", "carrera", "semestre", "motivo", "jornada"),
            ),
            *map(
                _date_key_field,
                ("inicio_estudios", "desercion", "inicio_semestre", "final_semestre"),
            ),
            Field(GRADE_COLUMN, "decimal(3,1)"),
            Field("cantidad_materias_perdidas", "string", limit=50),
            Field(LOSS_COLUMN, "decimal(12,2)", default=0),
            Field(DEBT_COLUMN, "decimal(12,2)", default=0),
            *_AUDIT_FIELDS,
        ),
    ),
)

TABLES = {table.name: table for table in _TABLE_DEFINITIONS}

# Tables reference only earlier tiers, so the tables within a tier can be loaded in parallel.
LOAD_TIERS = (
    tuple(table.name for table in _TABLE_DEFINITIONS if not table.foreign_keys),
    (DIM_STUDENT,),
    (FACT_ENROLLMENT,),
)
