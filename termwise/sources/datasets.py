"""Readers for the registrar's input tables, stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from termwise.model import FACT_ENROLLMENT, DIM_STUDENT
from termwise.records import DELIVERY_SCHEMA, require_raw_fields
from termwise.sources.storage import read_table, require_path

HISTORY_TABLE = "matriculas"
DELIVERIES_TABLE = "novedades"
UPLOADS_TABLE = "libros"

# Maps each warehouse table to the staging table that holds its pending rows.
PENDING_TABLES = {DIM_STUDENT: "carga_alumno", FACT_ENROLLMENT: "carga_hecho"}


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw enrollment history. Fails fast if the table or a required column is missing."""
    history_df = spark.read.parquet(
        require_path(spark, get_table_path(data_dir, HISTORY_TABLE))
    )
    require_raw_fields(history_df)
    return history_df


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records delivered after the history cutoff, including redelivered duplicates."""
    return read_table(
        spark, get_table_path(data_dir, DELIVERIES_TABLE), DELIVERY_SCHEMA
    )


def read_pending(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the unvalidated rows staged for warehouse table ``table``, numbered by ``linea``."""
    return spark.read.parquet(
        require_path(spark, get_table_path(data_dir, PENDING_TABLES[table]))
    )


def read_pending_load(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all staged rows, keyed by target warehouse table."""
    return {table: read_pending(spark, data_dir, table) for table in PENDING_TABLES}
