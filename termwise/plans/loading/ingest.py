"""Ingest folders of workbooks or CSV extracts as raw records with source lineage."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.parsing import parse_key_columns
from termwise.records import RAW_FIELDS, ROW_COL, get_extra_fields
from termwise.sources.csv_tables import read_csv, write_csv
from termwise.sources.datasets import HISTORY_TABLE, get_table_path
from termwise.sources.extracts import file_order, read_extracts, read_named_extracts
from termwise.sources.storage import write_table
from termwise.sources.workbooks import read_workbooks

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """Output of an ingestion: the ingested ``records`` and the ``quarantined`` files or records."""

    records: DataFrame
    quarantined: DataFrame


def convert_workbooks_to_csv(
    spark: SparkSession, source: str, output: str, numbered: bool = False
) -> IngestionResult:
    """Convert the workbooks under ``source`` to CSV in ``output/records``.

    ``output/files`` lists the path of each ``libro_id``, along with the error for any unreadable workbook.
    """
    workbooks = read_workbooks(spark, source, numbered)
    row_count = write_csv(workbooks.records, f"{output}/records")
    file_count = write_csv(workbooks.files, f"{output}/files")
    unreadable_df = read_csv(spark, f"{output}/files", workbooks.files.schema).filter(
        "problem IS NOT NULL"
    )
    log.info(
        "Read %d rows of %d columns from %d workbooks",
        row_count,
        len(RAW_FIELDS),
        file_count,
    )
    if unreadable_count := unreadable_df.count():
        log.warning(
            "%d workbooks are unreadable; they are listed in %s/files",
            unreadable_count,
            output,
        )
    return IngestionResult(
        read_csv(spark, f"{output}/records", workbooks.records.schema), unreadable_df
    )


def ingest_workbooks(
    spark: SparkSession, source: str, output: str, numbered: bool = False
) -> IngestionResult:
    """Write workbook records to the raw history table in data folder ``output`` and list the unreadable files."""
    workbooks = read_workbooks(spark, source, numbered)
    records_df = workbooks.records.withColumns(
        {**parse_key_columns(), ROW_COL: file_order("libro_id", "sheet_row")}
    )
    return _store(records_df, workbooks.unreadable, output)


def ingest_extracts(
    spark: SparkSession, source: str, output: str, numbered: bool = False
) -> IngestionResult:
    """Write well-formed CSV records to the raw history table in data folder ``output`` and quarantine the rest.

    Fields are mapped by position; header names are ignored.
    """
    return _store_extracts(read_extracts(spark, source, numbered), output)


def ingest_named_extracts(
    spark: SparkSession,
    source: str,
    output: str,
    numbered: bool = False,
    keep_extra: bool = False,
) -> IngestionResult:
    """Like :func:`ingest_extracts`, but map fields by each file's header and optionally keep extra columns."""
    return _store_extracts(
        read_named_extracts(spark, source, numbered, keep_extra), output
    )


def _store_extracts(records_df: DataFrame, output: str) -> IngestionResult:
    valid_df = records_df.filter("well_formed").select(
        "archivo_id", "record_no", *RAW_FIELDS, *get_extra_fields(records_df), ROW_COL
    )
    malformed_df = records_df.filter("NOT well_formed").select(
        "archivo_id", "path", "record_no", "text", "problem"
    )
    return _store(valid_df, malformed_df, output)


def _store(
    records_df: DataFrame, quarantined_df: DataFrame, output: str
) -> IngestionResult:
    history_df = write_table(records_df, get_table_path(output, HISTORY_TABLE))
    return IngestionResult(
        history_df, write_table(quarantined_df, f"{output}/quarantine/input")
    )
