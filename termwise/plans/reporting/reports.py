"""The denormalized analysis view and the ten business reports on dropout.

The reports count dropout rows, not distinct students, and break ties by label.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.measures import sum_money, rounded_percent
from termwise.model import FACT_LOOKUPS, LOSS_COLUMN, PERSON_ID_COLUMN, STUDENT_LOOKUPS
from termwise.operators.frames import label_rows, unpivot_columns, union_all
from termwise.records import LEVEL_COL
from termwise.sources.storage import (
    checkpoint,
    list_children,
    read_table,
    require_safe_to_overwrite,
    write_table,
)
from termwise.warehouse import (
    DROPOUT_DATE_COL,
    DROPPED_COL,
    Warehouse,
    with_dropout_flag,
)

log = logging.getLogger(__name__)

# Label, lower bound (exclusive) and upper bound (inclusive), so "15-20" starts at 16.
AGE_BANDS = (
    ("15-20", 15, 20),
    ("21-25", 20, 25),
    ("26-30", 25, 30),
    ("31-40", 30, 40),
    ("41+", 40, 100),
)


@dataclass(frozen=True)
class ReportSpec:
    """Definition of a dropout report: grouping attribute, column heading, sort order and optional row limit."""

    attribute: str
    heading: str
    order: Literal["loss", "count", "label", "number"]
    top: int | None = None


# The ten reports, with the names and column headings that consumers expect.
REPORTS = {
    "Perdida_por_Carrera": ReportSpec("carrera", "carrera", "loss"),
    "Desercion_por_Ciudad": ReportSpec("ciudad", "Ciudad", "count", top=10),
    "Desercion_por_Genero": ReportSpec("genero", "Genero", "label"),
    "Desercion_por_Edad": ReportSpec("rango_edad", "Rango_Edad", "label"),
    "Desercion_por_Estrato": ReportSpec("estrato", "Estrato", "label"),
    "Desercion_por_Semestre": ReportSpec("nivel_semestre", "Semestre", "number"),
    "Desercion_por_Ocupacion": ReportSpec("ocupacion", "Ocupacion", "count"),
    "Desercion_por_Financiamiento": ReportSpec(
        "financiamiento", "Financiamiento", "count"
    ),
    "Desercion_por_Motivo": ReportSpec("motivo", "Motivo", "count"),
    "Desercion_por_Jornada": ReportSpec("jornada", "Jornada", "label"),
}

# Primary sort key (ascending) for each sort order. The label is the tiebreaker.
_SORT_EXPRESSIONS = {
    "loss": "-loss",
    "count": "-dropouts",
    "label": "0",
    "number": "try_cast(label AS int)",
}


def flatten(warehouse: Warehouse) -> DataFrame:
    """Return one row per fact whose ten foreign keys resolve, with student attributes as of that semester."""
    return warehouse.facts(
        PERSON_ID_COLUMN, LEVEL_COL, *STUDENT_LOOKUPS, *FACT_LOOKUPS
    ).selectExpr(
        "id_hecho",
        PERSON_ID_COLUMN,
        "edad",
        *STUDENT_LOOKUPS,
        "carrera",
        f"{LEVEL_COL} AS nivel_semestre",
        "motivo",
        "jornada",
        LOSS_COLUMN,
        DROPOUT_DATE_COL,
    )


def dropouts(warehouse: Warehouse) -> DataFrame:
    """Return the dropout rows of :func:`flatten`. The filter is pushed down to the scan, before any join."""
    return with_dropout_flag(flatten(warehouse)).filter(DROPPED_COL)


def assign_age_band(age: str, include_lowest: bool = False) -> Column:
    """Return the age band label for column ``age``, or null if it is out of range.

    With ``include_lowest``, age 15 is included in the first band.
    """
    cases = [
        f"WHEN {age} > {lower} AND {age} <= {upper} THEN '{label}'"
        for label, lower, upper in AGE_BANDS
    ]
    if include_lowest:
        label, min_age, _ = AGE_BANDS[0]
        cases.append(f"WHEN {age} = {min_age} THEN '{label}'")
    return F.expr(f"CASE {' '.join(cases)} END")


def business_reports(
    warehouse: Warehouse, *names: str, include_lowest_age: bool = False
) -> DataFrame:
    """Compute the named reports (all ten by default) as one table, in a single pass over the dropouts.

    The age report always includes all five bands.
    """
    specs = {name: REPORTS[name] for name in names or REPORTS}
    labels = unpivot_columns(
        {name: F.expr(f"string({spec.attribute})") for name, spec in specs.items()},
        "report",
        "label",
    )
    dropouts_df = dropouts(warehouse).withColumn(
        "rango_edad", assign_age_band("edad", include_lowest_age)
    )
    union_inputs = [
        dropouts_df.select(labels, "id_hecho", LOSS_COLUMN).filter("label IS NOT NULL")
    ]
    if "Desercion_por_Edad" in specs:
        age_bands = label_rows(
            dropouts_df.sparkSession, "label", (label for label, _, _ in AGE_BANDS)
        )
        union_inputs.append(age_bands.withColumn("report", F.lit("Desercion_por_Edad")))
    totals = union_all(union_inputs).groupBy("report", "label")
    totals = totals.agg(
        F.count("id_hecho").alias("dropouts"), sum_money(LOSS_COLUMN).alias("loss")
    )

    def build_case_expr(get_expr: Callable[[ReportSpec], object]) -> Column:
        cases = " ".join(
            f"WHEN '{name}' THEN {get_expr(spec)}" for name, spec in specs.items()
        )
        return F.expr(f"CASE report {cases} END")

    rank_window = Window.partitionBy("report").orderBy(
        build_case_expr(lambda spec: _SORT_EXPRESSIONS[spec.order]), "label"
    )
    is_loss_report = build_case_expr(lambda spec: spec.order == "loss")
    return (
        totals.withColumn("position", F.row_number().over(rank_window))
        .filter(
            build_case_expr(
                lambda spec: f"position <= {spec.top}" if spec.top else True
            )
        )
        .select(
            "report",
            "label",
            "position",
            F.when(~is_loss_report, F.col("dropouts")).alias("cantidad_desertores"),
            F.when(is_loss_report, F.col("loss")).alias("valor_perdida"),
        )
    )


def build_business_report(
    warehouse: Warehouse, name: str, include_lowest_age: bool = False
) -> DataFrame:
    """Build a single report as a sorted two-column table with the headings that consumers expect."""
    spec = REPORTS[name]
    label_expr = "int(label)" if spec.order == "number" else "label"
    measure_expr = (
        f"valor_perdida AS {LOSS_COLUMN}"
        if spec.order == "loss"
        else "cantidad_desertores AS Cantidad_Desertores"
    )
    report_df = business_reports(warehouse, name, include_lowest_age=include_lowest_age)
    return report_df.orderBy("position").selectExpr(
        f"{label_expr} AS {spec.heading}", measure_expr
    )


def publish_reports(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with one ``report=<name>`` partition per report and return the published data.

    All ten reports come from a single scan, so they reflect the same snapshot. They are computed before
    the previous output is overwritten, and a report with no rows is written as an empty partition.
    """
    reports = checkpoint(business_reports(warehouse))
    writer = reports.sortWithinPartitions("report", "position").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("report").parquet(
        require_safe_to_overwrite(reports.sparkSession, output_dir), mode="overwrite"
    )
    for partition in {f"report={name}" for name in REPORTS}.difference(
        list_children(reports.sparkSession, output_dir)
    ):
        write_table(reports.drop("report").limit(0), f"{output_dir}/{partition}")
    published = read_table(reports.sparkSession, output_dir, reports.schema).select(
        *reports.columns
    )
    # Every dropout row has exactly one gender, so the gender report sums to the total row count.
    dropout_count = (
        published.filter("report = 'Desercion_por_Genero'")
        .agg(F.sum("cantidad_desertores"))
        .first()[0]
    )
    log.info(
        "Published %d reports on %d dropout rows to %s",
        len(REPORTS),
        dropout_count or 0,
        output_dir,
    )
    return published


def get_top_programs_by_loss(warehouse: Warehouse, count: int = 10) -> DataFrame:
    """Return the ``count`` programs with the highest projected loss."""
    sort_cols = [F.desc(LOSS_COLUMN), "carrera"]
    top_programs = (
        dropouts(warehouse)
        .groupBy("carrera")
        .agg(sum_money(LOSS_COLUMN).alias(LOSS_COLUMN))
        .orderBy(*sort_cols)
        .limit(count)
    )
    ranking = top_programs.agg(
        F.expr(
            f"sort_array(collect_list(struct(-{LOSS_COLUMN}, carrera, {LOSS_COLUMN}))) AS programs"
        )
    )
    return ranking.selectExpr("posexplode(programs) AS (index, program)").selectExpr(
        "program.carrera", "index + 1 AS position", f"program.{LOSS_COLUMN}"
    )


def shares(warehouse: Warehouse) -> DataFrame:
    """Compute the percentage of dropouts by gender and by shift, and of all enrollments by reason."""
    labels = unpivot_columns(
        {name: F.col(name) for name in ("genero", "jornada")}, "breakdown", "label"
    )
    enrollments = warehouse.facts("carrera", LEVEL_COL, optional=["motivo"])
    reason_shares = _compute_label_shares(
        enrollments.selectExpr("'motivo' AS breakdown", "motivo AS label"), decimals=2
    )
    return _compute_label_shares(
        dropouts(warehouse).select(labels), decimals=1
    ).unionByName(reason_shares)


def summarize_reason_classes(
    warehouse: Warehouse, pattern: str = "%mixt%"
) -> DataFrame:
    """Compute enrollment counts and percentages by reason class.

    Reasons that match the ``ILIKE`` pattern are labeled "Mixta" and those that do not are labeled "Área".
    """
    matches_pattern = F.col("motivo").ilike(pattern)
    label = (
        F.when(matches_pattern, "Mixta").when(~matches_pattern, "Área").alias("label")
    )
    labeled_df = warehouse.facts(optional=["motivo"]).select(
        F.lit("motivo").alias("breakdown"), label
    )
    return _compute_label_shares(labeled_df, decimals=2).selectExpr(
        "label AS tipo", "cantidad", "percent"
    )


def _compute_label_shares(labeled_df: DataFrame, decimals: int) -> DataFrame:
    """Compute each label's count and percentage per breakdown. Null labels count toward the denominator only."""
    counts = labeled_df.groupBy("breakdown", "label").agg(
        F.count("*").alias("cantidad")
    )
    breakdowns = counts.groupBy("breakdown").agg(
        F.sum("cantidad").alias("total"),
        F.collect_list(F.struct("label", "cantidad")).alias("labels"),
    )
    counts = breakdowns.selectExpr("breakdown", "total", "inline(labels)")
    share = rounded_percent("cantidad", "total", decimals).alias("percent")
    return counts.filter("label IS NOT NULL").select(
        "breakdown", "label", "cantidad", share
    )
