"""Build the nested JSON documents that the dashboard pages load.

Documents contain only aggregates by level, stratum, reason or day, so their size does not depend on
the number of students.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.plans.reporting.dashboard import (
    ECONOMIC_IMPACT,
    RATE_BY_LEVEL,
    RISK_BY_STRATUM,
)
from termwise.plans.reporting.filters import FILTER_COLUMNS
from termwise.sources.storage import require_safe_to_overwrite

_SUCCESS_FIELD = "true AS success"


def build_summary_documents(summary_df: DataFrame) -> DataFrame:
    """Build one summary document per filter."""
    return summary_df.selectExpr(
        *FILTER_COLUMNS, _SUCCESS_FIELD, "total_servicios", "total_unidades", "tipos"
    )


def build_kpi_documents(kpi_df: DataFrame) -> DataFrame:
    """Build one KPI document per filter, with levels sorted numerically and strata lexicographically."""
    sections = {
        "kpi1_tasa_desercion": (
            RATE_BY_LEVEL,
            "try_cast(grupo AS int) AS semestre, valor AS tasa_desercion",
        ),
        "kpi2_impacto_economico": (ECONOMIC_IMPACT, "impact AS impacto_economico"),
        "kpi3_concentracion_riesgo": (
            RISK_BY_STRATUM,
            "grupo AS estrato, estudiantes, desertores, valor AS tasa_riesgo",
        ),
    }
    return kpi_df.groupBy(*FILTER_COLUMNS).agg(
        F.expr(_SUCCESS_FIELD),
        *(
            F.expr(
                f"{_build_sorted_list_sql(f'struct({fields})', f'kpi = {kpi}')} AS {name}"
            )
            for name, (kpi, fields) in sections.items()
        ),
    )


def build_daily_document(daily_df: DataFrame) -> DataFrame:
    """Build a single document with the daily time series sorted by date."""
    series_sql = _build_sorted_list_sql(
        "struct(anio, mes, dia, struct(fecha, cantidad) AS point)"
    )
    return daily_df.selectExpr(_SUCCESS_FIELD, f"{series_sql}.point AS datos")


def build_menu_document(options_df: DataFrame) -> DataFrame:
    """Build a single document with the options for both filter menus."""
    programs_sql = _build_sorted_list_sql("valor", "filtro = 'carreras'")
    levels_sql = _build_sorted_list_sql(
        "try_cast(valor AS int)", "filtro = 'semestres'"
    )
    return options_df.selectExpr(
        _SUCCESS_FIELD, f"{programs_sql} AS carreras", f"{levels_sql} AS semestres"
    )


def write_documents(documents: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with the documents as JSON Lines. Unset filters are written as null."""
    documents.write.json(
        require_safe_to_overwrite(documents.sparkSession, output_dir),
        mode="overwrite",
        ignoreNullFields=False,
    )


def to_json_string(document: DataFrame) -> str:
    """Serialize a single document to a JSON string."""
    return document.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).first()[0]


def _build_sorted_list_sql(element_sql: str, condition: str = "true") -> str:
    return f"sort_array(collect_list({element_sql}) FILTER (WHERE {condition}))"
