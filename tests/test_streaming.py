"""Streaming results must match batch results despite out-of-order micro-batches, restarts and an injected failure."""

import shutil
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from termwise import plain_sql
from termwise.model import FACT_ENROLLMENT, TABLES
from termwise.records import DELIVERY_SCHEMA, UPLOAD_SCHEMA
from termwise.streaming.deliveries import best_records, daily_dropouts, validate
from termwise.streaming.enrollments import dropout_rates, student_debts
from termwise.streaming.facts import track_loss_by_program
from termwise.streaming.job import StreamJob, read_stream
from termwise.streaming.uploads import ingest_uploads
from termwise.warehouse import Warehouse
from tests.support import (
    assert_same_table,
    collect_dicts,
    create_df,
    run_sql,
    collect_tuples,
)
from tests.workbook_files import build_workbook


def inject_failure_before_commit(job: StreamJob) -> None:
    """Write the next micro-batch's output, then fail before Spark commits the batch."""

    def write_and_fail(batch_df, batch_id):
        job.on_batch(batch_df, batch_id)
        raise OSError("the application was lost")

    with pytest.raises(StreamingQueryException, match="the application was lost"):
        replace(job, on_batch=write_and_fail).catch_up()


def run_with_interruptions(spark, table: str, schema: str, make_job, tmp_path: Path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def create_job() -> StreamJob:
        return make_job(
            read_stream(spark, str(input_dir), schema, files_per_batch=1),
            str(tmp_path / "out"),
        )

    first_file, *remaining_files = sorted(Path(table).iterdir())
    shutil.copy(first_file, input_dir)
    assert not create_job().catch_up().isEmpty()
    for file in remaining_files:
        shutil.copy(file, input_dir)
    inject_failure_before_commit(create_job())
    return create_job().catch_up()


@pytest.mark.parametrize(
    ("name", "make_job"),
    [
        ("stream_validate_deliveries", validate),
        ("stream_best_record", best_records),
        ("stream_daily_dropouts", daily_dropouts),
        ("stream_dropout_rate_alerts", dropout_rates),
        ("stream_student_debt", student_debts),
    ],
)
def test_delivery_streams_match_batch_results(
    spark, rough_folder, tmp_path, name, make_job
):
    result_df = run_with_interruptions(
        spark, f"{rough_folder}/novedades.parquet", DELIVERY_SCHEMA, make_job, tmp_path
    )
    expected = run_sql(plain_sql.statement(name), rough_folder)
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)


def test_fact_stream_matches_batch_result(spark, rough_folder, tmp_path):
    def make_job(facts_df, output_dir):
        return track_loss_by_program(
            facts_df, Warehouse.read(spark, rough_folder), output_dir
        )

    result_df = run_with_interruptions(
        spark,
        f"{rough_folder}/{FACT_ENROLLMENT}.parquet",
        TABLES[FACT_ENROLLMENT].schema,
        make_job,
        tmp_path,
    )
    assert_same_table(
        result_df.toArrow(),
        run_sql(plain_sql.statement("stream_loss_by_program"), rough_folder),
    )


def test_correction_retracts_dropout_and_removes_empty_group(spark, tmp_path):
    def process_delivery(**record):
        delivery_df = create_df(
            spark, DELIVERY_SCHEMA, [{"identificacion": 1, "semestre": 1, **record}]
        )
        delivery_df.write.parquet(input_dir, mode="append")
        return collect_tuples(
            dropout_rates(
                read_stream(spark, input_dir, DELIVERY_SCHEMA), str(tmp_path / "out")
            ).catch_up()
        )

    input_dir = str(tmp_path / "inbox")
    assert process_delivery(
        novedad_id=1, carrera="Artes", fecha_desercion="2026-03-01"
    ) == [("artes", 1, 1, 1, 100, "ALERTA")]
    assert process_delivery(novedad_id=2, carrera="Leyes") == [
        ("leyes", 1, 1, 0, 0, "CUMPLE")
    ]


def test_deduplicates_uploaded_workbooks_by_content(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "out"
    workbook_bytes = build_workbook(
        [
            {"identificacion": student_id, "semestre": 1}
            for student_id in ("1", "1", "1.0", "NULL")
        ]
    )

    def make_timestamp(day: int) -> datetime:
        return datetime(2026, 1, day, tzinfo=UTC)

    def upload(*files) -> StreamJob:
        rows = [
            (libro_id, "a.xlsx", make_timestamp(libro_id), content)
            for libro_id, content in files
        ]
        create_df(spark, UPLOAD_SCHEMA, rows).write.parquet(input_dir, mode="append")
        return ingest_uploads(
            read_stream(spark, input_dir, UPLOAD_SCHEMA), str(output_dir)
        )

    upload((8, workbook_bytes), (9, workbook_bytes), (7, None)).catch_up()
    inject_failure_before_commit(
        upload((2, workbook_bytes), (3, b""), (4, workbook_bytes[:200]))
    )
    registry_df = upload((5, build_workbook([{"ciudad": "Cali"}]))).catch_up()
    assert [
        tuple(entry.values()) for entry in collect_dicts(registry_df, "first_libro_id")
    ] == [
        (2, 3, make_timestamp(9), True, 4, 2),
        (3, 2, make_timestamp(7), False, 0, 0),
        (4, 1, make_timestamp(4), False, 0, 0),
        (5, 1, make_timestamp(5), True, 1, 0),
    ]
    assert spark.read.parquet(str(output_dir / "raw" / "*")).count() == 5
    assert collect_tuples(
        spark.read.parquet(str(output_dir / "quarantine" / "*")), "libro_id"
    ) == [(4,), (7,)]
