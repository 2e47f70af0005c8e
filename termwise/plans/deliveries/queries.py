"""Delivery jobs over a data directory. Tables are written under ``output``, or to a scratch path by default."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termwise.model import DEFAULT_RUN_DATE, PERSON_ID_COLUMN
from termwise.plans.deliveries.drift import compute_label_drift
from termwise.plans.deliveries.incremental import (
    StandardizedTable,
    compute_restatements,
)
from termwise.plans.deliveries.keys import resolve_delivery_keys, extend_lookups
from termwise.plans.deliveries.upsert import CurrentEnrollments
from termwise.plans.deliveries.versions import TRACKED_KEYS, merge_versions
from termwise.sources.datasets import read_deliveries, read_history
from termwise.sources.storage import new_scratch_path, write_table
from termwise.warehouse import Warehouse


def upsert_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None, max_merges: int = 2
) -> DataFrame:
    """Upsert the deliveries into a stored table of each enrollment's current raw record."""
    enrollments = CurrentEnrollments(
        spark, output or new_scratch_path(spark, "current-enrollments")
    )
    enrollments.start_from(read_history(spark, data_dir))
    enrollments.merge_by_lote(read_deliveries(spark, data_dir), max_merges)
    return enrollments.table.read().drop("registrado")


def incremental_standardize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the standardized history, then reprocess only the students who have deliveries."""
    standardized = StandardizedTable(
        read_history(spark, data_dir), output or new_scratch_path(spark, "standardized")
    )
    standardized.create()
    standardized.apply(read_deliveries(spark, data_dir))
    return standardized.table.read()


def merge_student_versions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write a copy of the student dimension with the delivered profile changes merged in (SCD Type 2)."""
    merged = merge_versions(
        Warehouse.read(spark, data_dir), read_deliveries(spark, data_dir), run_date
    )
    written = write_table(merged, output or new_scratch_path(spark, "students"))
    return written.select(
        "id_alumno",
        PERSON_ID_COLUMN,
        *TRACKED_KEYS,
        "id_fecha_actualizacion",
        "activo",
        "action"
    )


def extend_lookup_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the lookups with the newly delivered labels added."""
    extended = extend_lookups(
        Warehouse.read(spark, data_dir).catalog(), read_deliveries(spark, data_dir)
    )
    return write_table(extended, output or new_scratch_path(spark, "lookups"))


def lookup_delivery_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension keys of each delivery, with 0 for unresolved keys."""
    return resolve_delivery_keys(
        Warehouse.read(spark, data_dir), read_deliveries(spark, data_dir)
    )


def restate_money_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debts and projected losses that must be posted or restated because of the deliveries."""
    return compute_restatements(
        read_history(spark, data_dir), read_deliveries(spark, data_dir)
    )


def delivery_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the label drift of each batch (``lote``) relative to the history."""
    return compute_label_drift(
        read_history(spark, data_dir), read_deliveries(spark, data_dir)
    )
