"""Streaming queries over the tables in a data directory. Each runs until all available input is processed.

When rerun with the same ``output``, a query processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from termwise.model import FACT_ENROLLMENT, TABLES
from termwise.records import DELIVERY_SCHEMA, ENROLLMENT_KEY, UPLOAD_SCHEMA
from termwise.sources.datasets import DELIVERIES_TABLE, UPLOADS_TABLE, get_table_path
from termwise.sources.storage import new_scratch_path
from termwise.streaming.deliveries import best_records, daily_dropouts, validate
from termwise.streaming.enrollments import dropout_rates, student_debts
from termwise.streaming.facts import track_loss_by_program
from termwise.streaming.job import read_stream
from termwise.streaming.uploads import ingest_uploads
from termwise.warehouse import Warehouse


def stream_workbook_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each distinct uploaded workbook once and return the upload register."""
    uploads = read_stream(spark, get_table_path(data_dir, UPLOADS_TABLE), UPLOAD_SCHEMA)
    return ingest_uploads(
        uploads, output or new_scratch_path(spark, "uploads")
    ).catch_up()


def stream_validate_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept or quarantine each delivery and return its verdict and warning flags."""
    validated_df = validate(
        _read_delivery_stream(spark, data_dir),
        output or new_scratch_path(spark, "validation"),
    ).catch_up()
    return validated_df.select(
        "novedad_id", "verdict", "bad_age", "bad_tuition", "late"
    )


def stream_best_record(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the most complete delivery for each enrollment."""
    best_df = best_records(
        _read_delivery_stream(spark, data_dir),
        output or new_scratch_path(spark, "best-records"),
    ).catch_up()
    return best_df.select(
        *ENROLLMENT_KEY,
        "novedad_id",
        "score",
        "carrera",
        "promedio",
        "fecha_desercion",
        "deliveries"
    )


def stream_daily_dropouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count deliveries and dropout notices by entry date and program."""
    return daily_dropouts(
        _read_delivery_stream(spark, data_dir),
        output or new_scratch_path(spark, "daily-dropouts"),
    ).catch_up()


def stream_dropout_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the dropout rate of each program and level with its target."""
    return dropout_rates(
        _read_delivery_stream(spark, data_dir),
        output or new_scratch_path(spark, "dropout-rates"),
    ).catch_up()


def stream_student_debt(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each student's current and peak debt across the terms received so far."""
    return student_debts(
        _read_delivery_stream(spark, data_dir),
        output or new_scratch_path(spark, "student-debts"),
    ).catch_up()


def stream_loss_by_program(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the projected loss of each program and term with its target."""
    facts = read_stream(
        spark, get_table_path(data_dir, FACT_ENROLLMENT), TABLES[FACT_ENROLLMENT].schema
    )
    return track_loss_by_program(
        facts,
        Warehouse.read(spark, data_dir),
        output or new_scratch_path(spark, "losses"),
    ).catch_up()


def _read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, get_table_path(data_dir, DELIVERIES_TABLE), DELIVERY_SCHEMA
    )
