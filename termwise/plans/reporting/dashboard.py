"""Dashboard metrics. Unlike the business reports, the KPIs count distinct students."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.dates import format_date_parts
from termwise.functions.measures import sum_money, percent, target_status
from termwise.model import DIM_DATE, FACT_ENROLLMENT, LOSS_COLUMN, PERSON_ID_COLUMN
from termwise.operators.distinct import count_entities
from termwise.operators.frames import union_all
from termwise.plans.reporting.filters import FILTER_COLUMNS, Filter, FilterSelection
from termwise.records import LEVEL_COL
from termwise.warehouse import DROPPED_COL, START_DATE_COL, Warehouse

RATE_BY_LEVEL = 1
ECONOMIC_IMPACT = 2
RISK_BY_STRATUM = 3

# A mean rate that is exactly on target may exceed it due to floating-point error.
_MEAN_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KpiTargets:
    """Upper thresholds for the dropout rate (%), projected loss and per-stratum dropout rate (%)."""

    dropout_rate: float = 15
    impact: int = 50_000_000
    risk: float = 20


def summary(warehouse: Warehouse, only: Filter | None = None) -> DataFrame:
    """Return each filter's enrollment count, projected loss and counts by reason (``tipos``, sorted by label)."""
    selection = FilterSelection(warehouse, only)
    base_totals = selection.facts(optional=["motivo"]).groupBy(
        *FILTER_COLUMNS, F.col("motivo").alias("tipo")
    )
    base_totals = base_totals.agg(
        F.count("*").alias("cantidad"), sum_money(LOSS_COLUMN).alias("loss")
    )
    reason_totals = selection.spread(base_totals).groupBy(*FILTER_COLUMNS, "tipo")
    reason_totals = reason_totals.agg(
        F.sum("cantidad").alias("cantidad"), sum_money("loss").alias("loss")
    )
    return reason_totals.groupBy(*FILTER_COLUMNS).agg(
        F.expr("coalesce(sum(cantidad), 0) AS total_servicios"),
        sum_money("loss").alias("total_unidades"),
        F.expr(
            "sort_array(collect_list(struct(tipo, cantidad)) FILTER (WHERE tipo IS NOT NULL)) AS tipos"
        ),
    )


def kpis(
    warehouse: Warehouse, only: Filter | None = None, targets: KpiTargets = KpiTargets()
) -> DataFrame:
    """Compute each filter's dropout rate by level, economic impact and dropout rate by stratum.

    ``valor`` holds the KPI value, and ``impact`` also holds the economic impact as an exact amount.
    A student who changed stratum is counted in each stratum.
    """
    selection = FilterSelection(warehouse, only)
    kpi_df = union_all(
        [_compute_dropout_rates(selection), _compute_economic_impact(selection)]
    )
    breach = F.when(
        F.col("kpi") == RATE_BY_LEVEL, F.col("valor") > targets.dropout_rate
    ).alias("breach")
    return kpi_df.select(
        *FILTER_COLUMNS,
        "kpi",
        "grupo",
        "estudiantes",
        "desertores",
        "valor",
        breach,
        "impact",
    )


def scorecard(kpi_df: DataFrame, targets: KpiTargets = KpiTargets()) -> DataFrame:
    """Score the result of :func:`kpis` against ``targets``, returning one row per filter.

    The rate is the unweighted mean over levels. A filter that matches no students misses the rate
    target and meets the risk target.
    """
    metrics = kpi_df.groupBy(*FILTER_COLUMNS).agg(
        F.expr(f"avg(valor) FILTER (WHERE kpi = {RATE_BY_LEVEL}) AS mean_rate"),
        F.max("impact").alias("impact"),
        F.expr(f"max(valor) FILTER (WHERE kpi = {RISK_BY_STRATUM}) AS max_risk"),
    )
    return metrics.select(
        *FILTER_COLUMNS,
        "mean_rate",
        target_status(
            F.col("mean_rate") <= targets.dropout_rate + _MEAN_TOLERANCE
        ).alias("rate_status"),
        "impact",
        F.least(percent("impact", str(targets.impact)), F.lit(100.0)).alias(
            "impact_pct"
        ),
        target_status(F.col("impact") <= targets.impact).alias("impact_status"),
        "max_risk",
        target_status(F.isnull("max_risk") | (F.col("max_risk") <= targets.risk)).alias(
            "risk_status"
        ),
    )


def count_daily_enrollments(warehouse: Warehouse) -> DataFrame:
    """Count enrollment facts per semester start date. Dates with no facts are omitted."""
    counts_by_date_key = (
        warehouse[FACT_ENROLLMENT]
        .groupBy(F.col(START_DATE_COL).alias("id_fecha"))
        .count()
    )
    grouped_by_day = counts_by_date_key.join(warehouse[DIM_DATE], "id_fecha").groupBy(
        "anio", "mes", "dia"
    )
    return grouped_by_day.agg(F.sum("count").alias("cantidad")).withColumn(
        "fecha", format_date_parts("anio", "mes", "dia")
    )


def _compute_dropout_rates(selection: FilterSelection) -> DataFrame:
    facts = selection.facts(PERSON_ID_COLUMN, optional=["estrato"]).withColumn(
        "nivel", F.col(LEVEL_COL)
    )
    grouping_sets = [
        (*scope, group_col)
        for group_col in ("nivel", "estrato")
        for scope in selection.scopes
    ]
    counts = count_entities(
        facts, PERSON_ID_COLUMN, DROPPED_COL, grouping_sets
    ).selectExpr(
        *(
            (
                name
                if any(name in scope for scope in selection.scopes)
                else f"NULL AS {name}"
            )
            for name in FILTER_COLUMNS
        ),
        f"if(nivel IS NULL, {RISK_BY_STRATUM}, {RATE_BY_LEVEL}) AS kpi",
        "coalesce(string(nivel), estrato) AS grupo",
        "entities AS estudiantes",
        "flagged AS desertores",
    )
    return counts.filter("grupo IS NOT NULL").withColumn(
        "valor", percent("desertores", "estudiantes")
    )


def _compute_economic_impact(selection: FilterSelection) -> DataFrame:
    base_totals = (
        selection.facts()
        .groupBy(*FILTER_COLUMNS)
        .agg(sum_money(LOSS_COLUMN).alias("impact"))
    )
    filter_totals = (
        selection.spread(base_totals)
        .groupBy(*FILTER_COLUMNS)
        .agg(sum_money("impact").alias("impact"))
    )
    return filter_totals.selectExpr(
        "*", f"{ECONOMIC_IMPACT} AS kpi", "'total' AS grupo", "double(impact) AS valor"
    )
