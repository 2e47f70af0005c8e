"""Tests for merging deliveries into stored tables. All student records are synthetic."""

from datetime import date

from termwise import plain_sql
from termwise.model import DIM_CATALOG, PERSON_ID_COLUMN, DIM_STUDENT
from termwise.plans.deliveries.incremental import (
    StandardizedTable,
    compute_restatements,
)
from termwise.plans.deliveries.keys import extend_lookups
from termwise.plans.deliveries.upsert import CurrentEnrollments
from termwise.plans.deliveries.versions import merge_versions
from termwise.records import DELIVERY_SCHEMA, RAW_FIELDS
from termwise.sources.datasets import read_deliveries, read_history
from termwise.sources.storage import materialize
from termwise.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_same_table,
    collect_dicts,
    create_df,
    create_raw_df,
    read_rows,
    run_sql,
    measure_shuffle_write,
    build_test_warehouse,
    collect_tuples,
)


def read_all_records(folder: str) -> tuple[list[dict], list[dict]]:
    def read_deduplicated(table: str, id_column: str) -> list[dict]:
        rows_by_id = {
            row[id_column]: row for row in read_rows(folder, table, id_column)
        }
        return [
            {"origin": table, "origin_id": key}
            | {name: row[name] for name in RAW_FIELDS}
            for key, row in rows_by_id.items()
        ]

    return read_deduplicated("matriculas", "fila"), read_deduplicated(
        "novedades", "novedad_id"
    )


def test_upsert_is_order_independent_and_idempotent(spark, rough_folder, tmp_path):
    deliveries = read_deliveries(spark, rough_folder)
    current = CurrentEnrollments(spark, str(tmp_path))
    for batch_filter in ("lote > 18", "lote <= 6", "lote > 3", "lote <= 6"):
        current.start_from(read_history(spark, rough_folder))
        current.merge(deliveries.filter(batch_filter))
    expected = run_sql(plain_sql.statement("upsert_deliveries"), rough_folder)
    assert_same_table(current.table.read().drop("registrado").toArrow(), expected)
    for origin, source_df in (
        ("matriculas", read_history(spark, rough_folder)),
        ("novedades", deliveries),
    ):
        null_key_df = source_df.filter(
            "identificacion IS NULL OR semestre IS NULL"
        ).distinct()
        quarantined_df = current.quarantine.read().filter(f"origin = '{origin}'")
        assert (
            collect_tuples(quarantined_df, *null_key_df.columns)
            == collect_tuples(null_key_df)
            != []
        )


def test_incremental_standardization_matches_full_refresh(
    spark, rough_folder, tmp_path, either_route
):
    deliveries = read_deliveries(spark, rough_folder)
    standardized = StandardizedTable(read_history(spark, rough_folder), str(tmp_path))
    for batch_filter in ("lote > 10", "lote <= 15", "true"):
        standardized.create()
        standardized.apply(deliveries.filter(batch_filter))
    history, delivered = read_all_records(rough_folder)
    assert collect_dicts(
        standardized.table.read(), "origin", "origin_id"
    ) == brute_force.standardize(history + delivered)

    reader = spark.read.schema(standardized.table.schema)
    first_changes, _, replay_changes = (
        reader.parquet(str(path))
        for path in sorted(tmp_path.glob("enrollments/*-changes"))
    )
    assert set(collect_tuples(first_changes, "identificacion")) == set(
        collect_tuples(deliveries.filter("lote > 10"), "identificacion")
    )
    assert replay_changes.isEmpty()


def test_standardized_rows_are_written_without_extra_shuffle(spark, tmp_path):
    history = create_raw_df(
        spark,
        *({"identificacion": student_id, "semestre": 1} for student_id in range(1000)),
    )
    standardized = StandardizedTable(history, str(tmp_path))
    shuffled_rows, _ = measure_shuffle_write(spark, standardized.create)
    assert shuffled_rows // 1000 == 2
    assert len(list(tmp_path.glob("enrollments/*-snapshot/*.parquet"))) == 8
    assert collect_tuples(
        standardized.table.rows_for(create_df(spark, "identificacion bigint", [(7,)])),
        "origin_id",
    ) == [(8,)]


def test_restatements_match_diff_of_two_full_runs(spark, rough_folder, either_route):
    def compute_measures(records):
        rows = [
            row
            for row in brute_force.with_debt_and_loss(brute_force.standardize(records))
            if row["semestre"] != -1
        ]
        return {
            (row["identificacion"], row["semestre"]): (row["debt"], row["loss"])
            for row in rows
        }

    history, delivered = read_all_records(rough_folder)
    old_measures = compute_measures(history)
    expected = []
    for key, (debt, loss) in compute_measures(history + delivered).items():
        old_debt, old_loss = old_measures.get(key, (None, None))
        if (old_debt, old_loss) != (debt, loss):
            expected.append(
                (
                    *key,
                    "restated" if key in old_measures else "inserted",
                    old_debt,
                    debt,
                    old_loss,
                    loss,
                )
            )
    assert (
        collect_tuples(
            compute_restatements(
                read_history(spark, rough_folder), read_deliveries(spark, rough_folder)
            )
        )
        == expected
    )


def test_correction_restates_debt_of_later_semesters(spark):
    unpaid = {"identificacion": 1, "mora": "True", "valor_semestre": "100"}
    history = create_raw_df(spark, unpaid | {"semestre": 1}, unpaid | {"semestre": 2})
    payment = create_df(
        spark,
        DELIVERY_SCHEMA,
        [unpaid | {"novedad_id": -5, "semestre": 1, "mora": "False", "edad": "20"}],
    )
    assert collect_tuples(
        compute_restatements(history, payment), "semestre", "old_debt", "new_debt"
    ) == [(1, 100, 0), (2, 200, 100)]


def test_incremental_lookup_keys_match_single_batch(spark, rough_folder):
    deliveries = read_deliveries(spark, rough_folder)
    catalog = Warehouse.read(spark, rough_folder).catalog()
    incremental_catalog = catalog
    for batch_filter in ("lote <= 8", "lote > 8", "true"):
        incremental_catalog = materialize(
            extend_lookups(incremental_catalog, deliveries.filter(batch_filter)),
            "lookups",
        )
    assert collect_tuples(incremental_catalog) == collect_tuples(
        extend_lookups(catalog, deliveries)
    )


def test_profile_change_inserts_one_scd2_version_idempotently(spark):
    students = [
        {"student": "1", "ciudad": "cali", "edad": 31},
        {"student": "2", "ciudad": "neiva"},
    ]
    warehouse = build_test_warehouse(spark, *students)
    city_change = {
        "novedad_id": 1,
        "identificacion": 1,
        "ciudad": " NEIVA",
        "nombre_alumno": "Ñata",
        "direccion": "x" * 201,
    }
    deliveries = create_df(
        spark,
        DELIVERY_SCHEMA,
        [city_change, {"novedad_id": 2, "identificacion": 2, "ciudad": "unheard of"}],
    )
    merged = materialize(
        merge_versions(warehouse, deliveries, date(2026, 7, 1)), "students"
    )
    assert collect_tuples(
        merged,
        "id_alumno",
        PERSON_ID_COLUMN,
        "nombre",
        "direccion",
        "edad",
        "activo",
        "action",
    ) == [
        (1, "1", None, None, 31, False, "closed"),
        (2, "2", None, None, 20, True, "unchanged"),
        (3, "1", "nata", None, 31, True, "inserted"),
    ]
    updated = Warehouse.of(
        {DIM_CATALOG: warehouse.catalog(), DIM_STUDENT: merged.drop("action")}
    )
    assert collect_tuples(
        merge_versions(updated, deliveries, date(2027, 1, 1)).drop("action")
    ) == collect_tuples(updated[DIM_STUDENT])
