"""Modeling jobs over the raw history in a data folder. Each job standardizes the history first."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termwise.model import DEBT_COLUMN, DEFAULT_RUN_DATE, FACT_ENROLLMENT, LOSS_COLUMN
from termwise.operators.frames import run_concurrently
from termwise.plans.cleaning.standardize import (
    export_standardized,
    apply_per_student,
    standardize,
)
from termwise.plans.modeling import money
from termwise.records import ENROLLMENT_KEY, ROW_COL
from termwise.sources.datasets import read_history
from termwise.sources.storage import materialize, new_scratch_path


def running_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's running balance of unpaid tuition by level."""
    debt_df = apply_per_student(read_history(spark, data_dir), money.with_running_debt)
    return debt_df.select(ROW_COL, *ENROLLMENT_KEY, "in_arrears", DEBT_COLUMN)


def projected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the projected tuition loss for each dropout."""
    return money.with_projected_loss(_load_enrollments(spark, data_dir)).select(
        ROW_COL, *ENROLLMENT_KEY, "remaining_terms", LOSS_COLUMN
    )


def loss_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each program's projected loss for several tuition growth rates and program lengths."""
    return money.compute_loss_by_scenario(_load_enrollments(spark, data_dir))


def raw_to_program_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropout rate, projected loss and outstanding debt per program directly from raw records."""
    return money.aggregate_program_totals(
        apply_per_student(read_history(spark, data_dir), money.student_totals)
    )


def _load_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(read_history(spark, data_dir), identified_only=True)
