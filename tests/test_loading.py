"""Tests for loading the warehouse store. All records, including the invalid ones, are synthetic."""

import csv
import json
import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from termwise.model import (
    DEBT_COLUMN,
    FACT_ENROLLMENT,
    GRADE_COLUMN,
    LOSS_COLUMN,
    PERSON_ID_COLUMN,
    DIM_STUDENT,
    TABLES,
)
from termwise.plans.integrity.preflight import find_primary_key_conflicts
from termwise.plans.loading import etl
from termwise.plans.loading.append import append_load, get_load_folder
from termwise.plans.loading.bulk import load_model_files
from termwise.plans.loading.etl import STAGES, StageFailed, WarehouseBuild
from termwise.plans.loading.ingest import ingest_extracts, convert_workbooks_to_csv
from termwise.plans.loading.inspection import read_loaded_facts, compute_table_stats
from termwise.plans.loading.queries import append_pending_load
from termwise.plans.loading.store import WarehouseStore
from termwise.plans.reporting.queries import top_programs_by_loss
from termwise.records import RAW_FIELDS
from termwise.sources.jdbc import Database
from termwise.warehouse import Warehouse
from tests.support import (
    column,
    create_df,
    get_physical_plan,
    build_test_warehouse,
    collect_tuples,
)
from tests.workbook_files import build_workbook

RUN_DATE = date(2026, 7, 1)
AUDIT_VALUES = {
    "id_fecha_creacion": 20260701,
    "id_fecha_actualizacion": 20260701,
    "activo": True,
}
RECORDS = [
    {
        "identificacion": "1.0",
        "semestre": 1,
        "carrera": "Artes",
        "valor_semestre": 100,
        "mora": 1,
        "promedio": 4.25,
    },
    {"identificacion": 2, "semestre": 1, "ciudad": "x" * 101},
    {"identificacion": 3, "semestre": 1, "valor_semestre": 10**10},
    {
        "identificacion": 4,
        "semestre": 9,
        "carrera": "ARTES",
        "valor_semestre": 100,
        "fecha_desercion": "2020-03-01",
    },
    {"identificacion": 1, "semestre": 1},
    {"semestre": 1},
]
EXPECTED_FACTS = [
    (1, 1, "1", 1, "artes", Decimal("4.3"), 39991231, 0, 100),
    (4, 4, "4", 9, "artes", 0, 20200301, 105, 0),
]


def write_csv_file(path: Path, fields, rows) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, fields)
        writer.writeheader()
        writer.writerows(rows)


def collect_tables(store: WarehouseStore) -> dict:
    return {name: collect_tuples(df) for name, df in store.read().tables().items()}


@pytest.fixture
def extracts(tmp_path):
    write_csv_file(tmp_path / "extracts" / "a.csv", RAW_FIELDS, RECORDS[:3])
    write_csv_file(tmp_path / "extracts" / "b.csv", RAW_FIELDS, RECORDS[3:])
    write_csv_file(
        tmp_path / "extracts" / "c.csv", ["too", "few"], [{"too": 1, "few": 2}]
    )
    return str(tmp_path / "extracts")


@pytest.fixture
def workbooks(tmp_path):
    (tmp_path / "workbooks").mkdir()
    for name, content in {
        "a": build_workbook(RECORDS[:3]),
        "b": build_workbook(RECORDS[3:]),
        "c": b"locked",
    }.items():
        (tmp_path / "workbooks" / f"{name}.xlsx").write_bytes(content)
    return str(tmp_path / "workbooks")


@pytest.fixture
def store(spark, tmp_path):
    return WarehouseStore(spark, str(tmp_path / "registrar's warehouse"))


@pytest.fixture
def model_files(tmp_path):
    folder = tmp_path / "model"
    write_csv_file(
        folder / "d_carrera",
        ["id_carrera", "nombre"],
        [{"id_carrera": 1, "nombre": "artes"}],
    )
    write_csv_file(
        folder / f"{DIM_STUDENT}.csv",
        TABLES[DIM_STUDENT].columns,
        [{"id_alumno": 7, PERSON_ID_COLUMN: "007", **AUDIT_VALUES}],
    )
    fact_fields = [
        name
        for name in TABLES[FACT_ENROLLMENT].columns
        if name not in ("id_hecho", DEBT_COLUMN)
    ]
    facts = [
        {"id_alumno": 7, "id_carrera": 1, GRADE_COLUMN: grade, **AUDIT_VALUES}
        for grade in ("4.25", "1")
    ]
    write_csv_file(folder / f"{FACT_ENROLLMENT.upper()}.CSV", fact_fields, facts)
    return folder


def test_conversion_and_ingestion_track_record_lineage(
    spark, workbooks, extracts, tmp_path
):
    converted = convert_workbooks_to_csv(spark, workbooks, str(tmp_path / "converted"))
    assert collect_tuples(converted.records, "libro_id", "sheet_row", "identificacion")[
        :4
    ] == [
        (1, 2, "1.0"),
        (1, 3, "2"),
        (1, 4, "3"),
        (2, 2, "4"),
    ]
    assert converted.quarantined.first().path.endswith("c.xlsx")
    ingested = ingest_extracts(spark, extracts, str(tmp_path / "ingested"))
    assert column(ingested.records, "identificacion") == [1, 2, 3, 4, 1, None]
    assert collect_tuples(ingested.quarantined, "archivo_id", "record_no", "text") == [
        (3, 1, "1,2")
    ]


def test_bulk_load_applies_defaults_and_is_idempotent(store, model_files, caplog):
    for _ in range(2):
        report = {
            row[0]: row[1:]
            for row in collect_tuples(load_model_files(store, str(model_files)))
        }
        expected_counts = {
            "d_carrera": (1, 0, 1),
            DIM_STUDENT: (1, 0, 1),
            FACT_ENROLLMENT: (2, 0, 2),
        }
        assert report == dict.fromkeys(TABLES, (0, 0, 0)) | expected_counts
    facts = store.spark.table(f"{store.database}.{FACT_ENROLLMENT}")
    assert collect_tuples(
        facts, "id_hecho", GRADE_COLUMN, LOSS_COLUMN, DEBT_COLUMN
    ) == [(1, Decimal("4.3"), None, 0), (2, 1, None, 0)]
    assert (
        collect_tuples(
            store.read().facts(PERSON_ID_COLUMN, "carrera"), PERSON_ID_COLUMN, "carrera"
        )
        == [("007", "artes")] * 2
    )
    assert "no model file for d_genero" in caplog.text


def test_append_rejects_reused_load_name_with_different_rows(spark, store):
    warehouse = build_test_warehouse(spark, {})
    store.copy_from(warehouse)
    students, facts = (
        warehouse[name].withColumn("linea", F.lit(1))
        for name in (DIM_STUDENT, FACT_ENROLLMENT)
    )
    append_load(
        store, {DIM_STUDENT: students, FACT_ENROLLMENT: facts.drop("id_hecho")}, "july"
    )
    with pytest.raises(ValueError, match="had other lines"):
        append_load(
            store,
            {
                DIM_STUDENT: students,
                FACT_ENROLLMENT: facts.drop("id_hecho").withColumn(
                    DEBT_COLUMN, F.lit(5)
                ),
            },
            "july",
        )
    assert store.read()[FACT_ENROLLMENT].count() == 2


def test_bulk_load_leaves_all_tables_empty_if_any_row_is_invalid(store, model_files):
    load_model_files(store, str(model_files))
    programs = [
        "2,twice",
        "2,twice",
        "two,unreadable key",
        "3,",
        "4," + "x" * 151,
        ",no key",
        '5,""',
    ]
    (model_files / "d_carrera").write_text(
        "\n".join(["id_carrera,etiqueta", *programs])
    )
    report = {
        row[0]: row[1:]
        for row in collect_tuples(load_model_files(store, str(model_files)))
    }
    assert (report["d_carrera"], report[DIM_STUDENT], report[FACT_ENROLLMENT]) == (
        (7, 6, 0),
        (1, 0, 0),
        (2, 2, 0),
    )
    rejected_df = store.spark.read.parquet(f"{store.location}/rejected").filter(
        "tabla = 'd_carrera'"
    )
    assert collect_tuples(rejected_df, "key", "outcome") == [
        *[(None, "not_null"), (None, "type"), (2, "primary_key"), (2, "primary_key")],
        *[(3, "not_null"), (4, "type")],
    ]


def test_failed_table_load_leaves_no_partial_rows(spark, store):
    store.recreate()
    label = F.when(F.col("id") < 99, "fine").otherwise(F.raise_error("broken source"))
    with pytest.raises(Exception, match="broken source"):
        store.load(
            {
                "d_ciudad": spark.range(100).select(
                    F.col("id").alias("id_ciudad"), label.alias("etiqueta")
                )
            }
        )
    assert store.read()["d_ciudad"].isEmpty()


def test_bucketed_students_and_facts_join_without_a_shuffle(spark, store, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    store.recreate(buckets=3)
    store.load(build_test_warehouse(spark, *[{}] * 9).tables())
    joined_df = Warehouse.in_database(spark, store.database).facts(PERSON_ID_COLUMN)
    assert collect_tuples(joined_df, "id_hecho", PERSON_ID_COLUMN) == [
        (fact_id, str(fact_id)) for fact_id in range(1, 10)
    ]
    assert "Exchange" not in get_physical_plan(joined_df)


def test_copy_from_preserves_rows_without_validation(spark, store):
    original = build_test_warehouse(spark, {"student": "9" * 101})
    store.copy_from(original)
    assert collect_tuples(
        Warehouse.in_database(spark, store.database)[DIM_STUDENT]
    ) == collect_tuples(original[DIM_STUDENT])


def test_append_rejects_source_warehouse_as_output(spark, rough_folder):
    with pytest.raises(ValueError, match="cannot replace"):
        append_pending_load(spark, rough_folder, output=f"{rough_folder}/")


@pytest.fixture
def pending(spark, store):
    store.recreate()
    store.load(build_test_warehouse(spark, {"id_hecho": 40}).tables())
    students = [
        {"id_alumno": 1},
        {"id_alumno": 2, "id_ciudad": 0},
        {"id_alumno": 2},
        {"id_alumno": 2},
        {},
    ]
    students.append({"id_alumno": 3, "telefono": "5" * 51})
    facts = [
        {"id_alumno": 2, GRADE_COLUMN: 4.25},
        {"id_alumno": 3},
        {GRADE_COLUMN: 99.95},
        {DEBT_COLUMN: math.nan},
        {"activo": None},
        {},
    ]
    fact_schema = TABLES[FACT_ENROLLMENT].unrounded_schema.replace("id_hecho", "linea")
    return {
        DIM_STUDENT: create_df(
            spark,
            f"linea bigint, {TABLES[DIM_STUDENT].schema}",
            (
                {"linea": line, PERSON_ID_COLUMN: "9", **AUDIT_VALUES, **row}
                for line, row in enumerate(students)
            ),
        ),
        FACT_ENROLLMENT: create_df(
            spark,
            fact_schema,
            ({"linea": line, **AUDIT_VALUES, **row} for line, row in enumerate(facts)),
        ),
    }


def test_append_loads_valid_rows_once_and_quarantines_invalid_rows(
    spark, store, pending
):
    before = collect_tables(store)
    outcomes = collect_tuples(append_load(store, pending, "july"))
    assert [row[2:] for row in outcomes] == [
        *[
            ("primary_key", None),
            ("foreign_key", None),
            ("loaded", 2),
            ("primary_key", None),
        ],
        *[("not_null", None), ("type", None)],
        *[
            ("loaded", 41),
            ("foreign_key", None),
            ("type", None),
            ("type", None),
            ("not_null", None),
            ("loaded", 42),
        ],
    ]
    after = collect_tables(store)
    assert all(after[name][: len(rows)] == rows for name, rows in before.items())
    assert collect_tuples(store.read()[FACT_ENROLLMENT], "id_hecho", GRADE_COLUMN) == [
        (40, None),
        (41, Decimal("4.3")),
        (42, None),
    ]
    assert (
        spark.read.parquet(
            f"{get_load_folder(store, 'july')}/quarantine/{FACT_ENROLLMENT}"
        ).count()
        == 4
    )

    assert collect_tuples(append_load(store, pending, "july")) == outcomes
    assert collect_tables(store) == after


def test_retry_completes_append_that_failed_after_writing_students(
    store, pending, monkeypatch
):
    original_append = store.append

    def fail_on_facts(name, df):
        if name == FACT_ENROLLMENT:
            raise OSError("storage went away")
        original_append(name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "append", fail_on_facts)
        append_load(store, pending, "july")
    with pytest.raises(RuntimeError, match="july"):
        append_load(store, pending, "august")
    append_load(store, pending, "july")
    assert collect_tuples(store.read()[DIM_STUDENT], "id_alumno") == [(1,), (2,)]
    assert collect_tuples(store.read()[FACT_ENROLLMENT], "id_hecho") == [
        (40,),
        (41,),
        (42,),
    ]


@pytest.mark.parametrize("name", TABLES)
def test_primary_key_conflicts_are_detected_in_every_table(spark, name):
    tables = build_test_warehouse(spark, {}).tables()
    warehouse_with_duplicate = Warehouse.of(
        {name: tables[name].union(tables[name].limit(1))}
    )
    assert [
        row[1:]
        for row in collect_tuples(
            find_primary_key_conflicts(warehouse_with_duplicate, {}, name)
        )
    ] == [(2, 0, 1, None)]


def test_full_build_quarantines_invalid_rows_and_cascades_through_foreign_keys(
    spark, workbooks, tmp_path
):
    build = WarehouseBuild(spark, workbooks, str(tmp_path / "out"), RUN_DATE)
    counts = build.run()
    assert tuple(counts) == STAGES
    assert (counts["convert"], counts["model"]["unidentified"]) == (
        {"records": 6, "quarantined": 1},
        1,
    )
    assert collect_tuples(read_loaded_facts(build)) == EXPECTED_FACTS
    assert collect_tuples(build.rejected_rows(), "tabla", "key", "outcome") == [
        ("d_alumno", 2, "foreign_key"),
        ("d_ciudad", 2, "type"),
        ("d_semestre", 3, "type"),
        (FACT_ENROLLMENT, 2, "foreign_key"),
        (FACT_ENROLLMENT, 3, "foreign_key"),
    ]
    assert collect_tuples(top_programs_by_loss(spark, build.store.location)) == [
        ("artes", 1, 105)
    ]

    first_run_tables = collect_tables(build.store)
    build.run()
    assert collect_tables(build.store) == first_run_tables


def test_interrupted_build_resumes_without_rewriting_files_or_duplicating_rows(
    spark, extracts, tmp_path
):
    output = tmp_path / "out"

    def get_data_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in output.rglob("part-*")}

    build = WarehouseBuild(spark, extracts, str(output), RUN_DATE, "csv")
    build.run(stop_after="load_dimensions")
    assert build.store.read()[FACT_ENROLLMENT].isEmpty()
    mtimes_before_resume = get_data_file_mtimes()

    # Simulate a crash: the fact table is partially loaded, and the next Spark application has no catalog entries.
    build.store.append(
        FACT_ENROLLMENT,
        spark.read.parquet(str(output / "model" / FACT_ENROLLMENT)).limit(1),
    )
    spark.sql(f"DROP DATABASE {build.store.database} CASCADE")
    build.run(resume=True)
    assert mtimes_before_resume.items() <= get_data_file_mtimes().items()
    assert collect_tuples(read_loaded_facts(build)) == EXPECTED_FACTS
    assert (FACT_ENROLLMENT, 2, 2, 2) in collect_tuples(compute_table_stats(build))

    mtimes_after_resume = get_data_file_mtimes()
    build.run(resume=True)
    assert get_data_file_mtimes() == mtimes_after_resume


def test_build_stops_at_first_failed_stage(spark, extracts, tmp_path, monkeypatch):
    failing_column = F.raise_error("bad rule").cast("int").alias("fila")
    monkeypatch.setattr(
        etl, "standardize", lambda raw, ages: raw.select(failing_column)
    )
    with pytest.raises(StageFailed, match="standardize.*bad rule"):
        WarehouseBuild(spark, extracts, str(tmp_path / "out"), RUN_DATE, "csv").run()
    assert list(
        json.loads((tmp_path / "out" / "progress.json").read_text())["finished"]
    ) == ["convert"]
    assert not (tmp_path / "out" / "model").exists()


def test_jdbc_settings_are_read_from_spark_conf_and_repr_hides_password(
    spark, configure
):
    assert Database.from_settings(spark) is None
    # Dummy URL and password; no connection is opened.
    configure("spark.termwise.jdbc.url", "jdbc:postgresql://db.invalid/college")
    configure("spark.termwise.jdbc.password", "not-a-real-password")
    database = Database.from_settings(spark)
    assert database.options["password"] == "not-a-real-password"
    assert "not-a-real-password" not in repr(database)
