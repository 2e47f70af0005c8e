"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from termwise.operators.frames import union_all
from termwise.plans.estimates.sketches import (
    find_frequent_values,
    estimate_quantiles,
    roll_up_summaries,
    student_summaries,
)
from termwise.sources.datasets import read_history
from termwise.sources.storage import new_scratch_path, write_table
from termwise.warehouse import Warehouse


def approx_kpi_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store sketches per program and term, and estimate distinct students and dropouts at every roll-up level."""
    summaries = student_summaries(Warehouse.read(spark, data_dir))
    stored = write_table(
        summaries, output or new_scratch_path(spark, "student-summaries")
    )
    return union_all(
        roll_up_summaries(stored, *group_cols)
        for group_cols in (("carrera", "term"), ("carrera",), ("term",), ())
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of tuition, grade, debt and loss per program."""
    return estimate_quantiles(Warehouse.read(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values (likely placeholders) in raw fields that should identify a single person."""
    return find_frequent_values(read_history(spark, data_dir))
