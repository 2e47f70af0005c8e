"""Streaming aggregation over the fact table, updated as new facts are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.dates import term_code
from termwise.functions.measures import sum_money, target_status
from termwise.model import LOSS_COLUMN
from termwise.plans.reporting.dashboard import KpiTargets
from termwise.records import LEVEL_COL
from termwise.streaming.job import StreamJob
from termwise.warehouse import DROPPED_COL, HALF_YEAR_COL, Warehouse, with_dropout_flag


def track_loss_by_program(
    facts_df: DataFrame,
    warehouse: Warehouse,
    folder: str,
    targets: KpiTargets = KpiTargets(),
) -> StreamJob:
    """Maintain the projected loss and target status per program and term. Dimension tables are static."""
    enriched_df = warehouse.with_attributes(
        with_dropout_flag(facts_df), HALF_YEAR_COL, "carrera", LEVEL_COL
    )
    totals_df = enriched_df.groupBy(
        "carrera", term_code(HALF_YEAR_COL).alias("term")
    ).agg(
        F.count("*").alias("enrollments"),
        F.count_if(DROPPED_COL).alias("dropout_facts"),
        sum_money(LOSS_COLUMN).alias("impact"),
    )
    summary_df = totals_df.withColumn(
        "status", target_status(F.col("impact") <= targets.impact)
    )
    return StreamJob.keeping(summary_df, ("carrera", "term"), folder)
