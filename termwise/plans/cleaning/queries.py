"""Cleaning jobs over the raw history in a data directory. ``output`` defaults to a scratch path."""

from pyspark.sql import DataFrame, SparkSession

from termwise.operators.frames import repartition_small_scan
from termwise.plans.cleaning import steps
from termwise.plans.cleaning.audit import audit_cleaning
from termwise.plans.cleaning.standardize import export_standardized
from termwise.sources.datasets import read_history
from termwise.sources.storage import new_scratch_path


def standardize_enrollments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one clean, typed row per student and level as CSV."""
    return export_standardized(
        read_history(spark, data_dir), output or new_scratch_path(spark, "standardized")
    ).rows


def repair_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's phone number, numeric fields, arrears flag and dates."""
    return steps.repair_values(read_history(spark, data_dir))


def normalize_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case, accents and punctuation in each record's text fields."""
    return steps.clean_text(repartition_small_scan(read_history(spark, data_dir)))


def impute_student_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing personal fields from the same student's other records."""
    return steps.impute_personal_fields(read_history(spark, data_dir))


def dedup_most_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record to the most complete record of the same enrollment."""
    return steps.trace_duplicates(read_history(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that standardization nulls, imputes and defaults in each field."""
    return audit_cleaning(read_history(spark, data_dir))


def sorted_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw records as globally sorted CSV with row numbers, then read them back."""
    exported_df = steps.export_sorted_records(
        read_history(spark, data_dir), output or new_scratch_path(spark, "sorted")
    )
    return exported_df.select(
        "position",
        "fila",
        "identificacion",
        "semestre",
        "nombre_alumno",
        "direccion",
        "ciudad",
    )
