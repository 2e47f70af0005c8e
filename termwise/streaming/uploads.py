"""Streaming ingestion of uploaded workbooks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.operators.frames import (
    run_concurrently,
    union_all,
    repartition_small_scan,
)
from termwise.operators.joins import broadcast_if_few_keys
from termwise.records import RAW_FIELDS, RAW_TEXT_SCHEMA, STUDENT_COL
from termwise.sources.keyed_table import KeyedTable
from termwise.sources.storage import write_table
from termwise.sources.workbooks import decode_workbooks
from termwise.streaming.job import StreamJob

_REGISTER_SCHEMA = (
    "digest string, first_libro_id bigint, uploads bigint, last_upload timestamp,"
    " readable boolean, records bigint, students bigint"
)
_CONTENT_STATS_COLUMNS = ("readable", "records", "students")


def ingest_uploads(uploads: DataFrame, output_dir: str) -> StreamJob:
    """Append each distinct workbook's records to ``raw`` once and track all uploads in ``register``.

    Files are deduplicated by SHA-256 digest. The content column is dropped before grouping by digest,
    and only the first copy is decoded. Unreadable files are recorded in ``quarantine``.
    """
    spark = uploads.sparkSession
    register = KeyedTable(spark, f"{output_dir}/register", _REGISTER_SCHEMA, ["digest"])
    raw = KeyedTable(
        spark, f"{output_dir}/raw", f"libro_id bigint, sheet_row int, {RAW_TEXT_SCHEMA}"
    )
    quarantine = KeyedTable(
        spark, f"{output_dir}/quarantine", "libro_id bigint, problem string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = write_table(
            _get_distinct_uploads(batch_df), f"{output_dir}/batch/arrivals"
        )
        existing_df = write_table(
            register.rows_for(incoming_df, before=batch_id),
            f"{output_dir}/batch/earlier",
        )
        new_keys_df = incoming_df.join(existing_df, "digest", "left_anti").selectExpr(
            "first_libro_id AS libro_id", "digest"
        )
        new_files_df = repartition_small_scan(batch_df).join(
            broadcast_if_few_keys(new_keys_df.select("libro_id")), "libro_id"
        )
        decoded_df = write_table(
            decode_workbooks(new_files_df, "libro_id", "contenido"),
            f"{output_dir}/batch/decoded",
        )

        entries_df = _merge_register_entries(
            union_all(
                [
                    existing_df,
                    incoming_df,
                    _compute_content_stats(decoded_df).join(new_keys_df, "libro_id"),
                ]
            ),
            *_CONTENT_STATS_COLUMNS,
        )
        records_df = decoded_df.filter("sheet_row IS NOT NULL").select(
            "libro_id", "sheet_row", *RAW_FIELDS
        )
        unreadable_df = decoded_df.filter("problem IS NOT NULL").select(
            "libro_id", "problem"
        )
        writes = (
            (raw, records_df),
            (quarantine, unreadable_df),
            (register, entries_df),
        )
        run_concurrently(
            spark, (partial(table.write, df, batch_id) for table, df in writes)
        )

    return StreamJob(
        uploads, process_batch, lambda: register.read().drop("digest"), output_dir
    )


def _get_distinct_uploads(batch_df: DataFrame) -> DataFrame:
    """Return one register entry per distinct file in the micro-batch."""
    entries_df = batch_df.selectExpr(
        "sha2(coalesce(contenido, X''), 256) AS digest",
        "libro_id AS first_libro_id",
        "1L AS uploads",
        "subido AS last_upload",
    )
    return _merge_register_entries(entries_df)


def _compute_content_stats(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.groupBy("libro_id").agg(
        F.expr("count(problem) = 0 AS readable"),
        F.expr("count(sheet_row) AS records"),
        F.count_distinct(STUDENT_COL).alias("students"),
    )


def _merge_register_entries(entries_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Merge register entries by digest. Only one entry per digest has non-null ``passthrough_cols``."""
    return entries_df.groupBy("digest").agg(
        F.min("first_libro_id").alias("first_libro_id"),
        F.sum("uploads").alias("uploads"),
        *(F.max(name).alias(name) for name in ("last_upload", *passthrough_cols)),
    )
