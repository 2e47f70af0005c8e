"""Data quality reports over the raw history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from termwise.operators.frames import repartition_small_scan
from termwise.plans.profiling.columns import find_label_corrections, profile_columns
from termwise.plans.profiling.conflicts import (
    find_conflicting_duplicates,
    find_shared_id_numbers,
)
from termwise.plans.profiling.identities import (
    compute_undocumented_kpis,
    resolve_identities,
)
from termwise.plans.profiling.oddities import find_anomalous_records
from termwise.sources.datasets import read_history
from termwise.warehouse import Warehouse


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, most frequent value and inferred type of each raw string field."""
    return profile_columns(repartition_small_scan(read_history(spark, data_dir)))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments whose duplicate records conflict on tuition, grade or dropout status."""
    return find_conflicting_duplicates(read_history(spark, data_dir))


def shared_id_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ID numbers that appear to be shared by multiple people."""
    return find_shared_id_numbers(read_history(spark, data_dir))


def suggest_label_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest warehouse label for each misspelled raw label."""
    return find_label_corrections(
        read_history(spark, data_dir), Warehouse.read(spark, data_dir).catalog()
    )


def resolve_student_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw record to a person by matching on name, phone and birth date."""
    return resolve_identities(repartition_small_scan(read_history(spark, data_dir)))


def flag_unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with implausible combinations of values, ranked for manual review."""
    return find_anomalous_records(repartition_small_scan(read_history(spark, data_dir)))


def undocumented_student_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropout, loss and debt KPIs for students with only missing or placeholder ID numbers."""
    return compute_undocumented_kpis(read_history(spark, data_dir))
