"""Tests for identity resolution and anomaly detection. All personal data in these records is synthetic."""

import re
from itertools import combinations

from termwise.model import CATALOG_SCHEMA
from termwise.plans.profiling.columns import find_label_corrections
from termwise.plans.profiling.conflicts import find_conflicting_duplicates
from termwise.plans.profiling.identities import (
    compute_undocumented_kpis,
    resolve_identities,
)
from termwise.plans.profiling.oddities import find_anomalous_records
from termwise.records import NO_DATE
from termwise.sources.datasets import read_history
from tests import brute_force
from tests.support import (
    column,
    create_df,
    get_physical_plan,
    create_raw_df,
    read_rows,
    collect_tuples,
)


def test_identity_resolution_matches_pairwise_reference(
    spark, rough_folder, either_route
):
    def get_match_keys(record):
        name = brute_force.fold(record["nombre_alumno"]) or "sin definir"
        birth_date = brute_force.day(record["fecha_nacimiento"])
        phone = re.sub("[^0-9]", "", (record["telefono"] or "").removesuffix(".0"))
        return (
            name != "sin definir" and "".join(name.split()),
            phone,
            birth_date != NO_DATE and birth_date,
        )

    records = {
        record["fila"]: record
        for record in read_rows(rough_folder, "matriculas", "fila")
    }
    match_keys = {row_id: get_match_keys(record) for row_id, record in records.items()}
    clusters = {row_id: {row_id} for row_id in records}
    for left, right in combinations(records, 2):
        if (
            clusters[left] is not clusters[right]
            and sum(
                bool(a) and a == b for a, b in zip(match_keys[left], match_keys[right])
            )
            >= 2
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            row_id,
            min(cluster),
            len(cluster),
            len({records[member]["identificacion"] for member in cluster} - {None}),
        )
        for row_id, cluster in clusters.items()
    ]
    assert (
        collect_tuples(resolve_identities(read_history(spark, rough_folder)))
        == expected
    )


def test_resolves_long_chain_of_transitive_matches(spark):
    chain = [
        {
            "nombre_alumno": f"n{step // 3}",
            "telefono": str((step + 1) // 3),
            "fecha_nacimiento": f"{1900 + (step + 2) // 3}-01-01",
        }
        for step in range(90)
    ]
    name_only_record = {"nombre_alumno": "n0", "fecha_nacimiento": "3999-12-31"}
    identities_df = resolve_identities(
        create_raw_df(spark, *chain, name_only_record, name_only_record)
    )
    assert column(identities_df, "person_id") == [1] * 90 + [91, 92]


def test_students_sharing_placeholder_id_are_counted_separately(spark, either_route):
    def make_record(
        student_id: int | None, person: int, level: int, **extra_fields
    ) -> dict:
        match_keys = {
            "nombre_alumno": f"n{person}",
            "fecha_nacimiento": f"200{person}-01-01",
        }
        return {
            "identificacion": student_id,
            "semestre": level,
            "valor_semestre": "100",
            **match_keys,
            **extra_fields,
        }

    placeholder_records = [
        make_record(999, person, level) for person in range(5) for level in (1, 2, 2)
    ]
    other_records = [
        make_record(None, 0, 9, fecha_desercion="2020-03-01", mora="1"),
        make_record(7, 7, 1),
        make_record(7, 8, 2),
    ]
    documented_elsewhere = [make_record(None, 7, 2, mora="1"), make_record(999, 8, 3)]
    kpis_df = compute_undocumented_kpis(
        create_raw_df(
            spark, *placeholder_records, *other_records, *documented_elsewhere
        )
    )
    assert collect_tuples(
        kpis_df, "enrollments", "students", "dropouts", "loss", "outstanding_debt"
    ) == [(11, 5, 1, 105, 100)]


def test_suggests_nearest_label_within_edit_distance_two(spark):
    catalog_df = create_df(
        spark,
        CATALOG_SCHEMA,
        [(1, "ciudad", "cali"), (2, "ciudad", "cala"), (3, "carrera", "calixxx")],
    )
    raw_df = create_raw_df(
        spark,
        *(
            {"ciudad": city}
            for city in ("Calí", "calo", "CALO", "clai", "ca", "calixxx")
        ),
    )
    assert collect_tuples(
        find_label_corrections(raw_df, catalog_df)
        .filter("catalogo = 'ciudad'")
        .drop("catalogo")
    ) == [
        ("ca", 1, "cala", 2),
        ("calixxx", 1, None, None),
        ("calo", 2, "cala", 1),
        ("clai", 1, "cala", 2),
    ]


def test_flags_only_injected_anomalies(spark):
    def make_normal_record(student_id: int) -> dict:
        age = 18 + student_id % 20
        return {
            "identificacion": student_id,
            "semestre": 1,
            "edad": str(age),
            "fecha_nacimiento": f"{2020 - age}-0{1 + student_id % 9}-01",
            "carrera": "Artes",
            "motivo": "En curso",
            "valor_semestre": str(2_000_000 + student_id * 5_000),
            "fecha_inicio_estudios": "2020-02-01",
            "fecha_inicio_semestre": "2020-02-01",
            "fecha_final_semestre": "2020-06-01",
        }

    anomalies = {
        3: {"valor_semestre": "3000000000"},
        40: {"edad": "55", "fecha_final_semestre": "2019-06-01"},
        77: {"fecha_desercion": "2020-03-01"},
        90: {"semestre": 11},
    }
    out_of_range = {5: {"edad": "150", "valor_semestre": "-1"}}
    raw_df = create_raw_df(
        spark,
        *(
            make_normal_record(i) | (anomalies | out_of_range).get(i, {})
            for i in range(1, 500)
        ),
    )
    ranked_df = find_anomalous_records(raw_df)
    assert (77, "left_on 2020-03-01, reason en curso") in collect_tuples(
        ranked_df, "fila", "evidence"
    )
    flagged = collect_tuples(ranked_df, "position", "fila", "reasons")
    assert [position for position, _, _ in flagged] == [1, 2, 3, 4] and flagged[0][
        1
    ] == 40
    assert {row_id: set(reasons.split(", ")) for _, row_id, reasons in flagged} == {
        3: {"tuition_for_program"},
        40: {"age_for_birth_date", "length_of_term"},
        77: {"dropout_for_reason"},
        90: {"level_for_time_enrolled"},
    }


def test_counts_distinct_values_only_for_conflicting_enrollments(spark):
    rows_by_student = {
        1: [("3", "0", None), ("3.0", "-0.0", None), ("x", None, "3999-12-31")],
        2: [("1", "4", None), ("2", "4", None), ("2", None, None), ("4", "4.0", None)],
        3: [(None, None, "2020-03-01"), (None, None, None)],
        4: [("5", "1", None), (None, "2", None)],
        None: [("1", "1", None), ("2", "2", None)],
    }
    fields = (
        "identificacion",
        "semestre",
        "valor_semestre",
        "promedio",
        "fecha_desercion",
    )
    records = (
        dict(zip(fields, (student_id, 1, *row)))
        for student_id, rows in rows_by_student.items()
        for row in rows
    )
    conflicts_df = find_conflicting_duplicates(create_raw_df(spark, *records))
    plan = get_physical_plan(conflicts_df)
    assert "LeftSemi" in plan and "Expand" not in plan
    assert collect_tuples(conflicts_df) == [
        (2, 1, 4, 3, 1, 0, 1, 4),
        (3, 1, 2, 0, 0, 1, None, None),
        (4, 1, 2, 1, 2, 0, 5, 5),
    ]
