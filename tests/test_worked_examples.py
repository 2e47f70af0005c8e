"""Check each job against results calculated by hand from its rules, independently of its SQL.

All students and all data quality issues in their records are synthetic.
"""

import math
from datetime import date
from decimal import Decimal

import pytest

from termwise.model import (
    DEBT_COLUMN,
    FACT_ENROLLMENT,
    GRADE_COLUMN,
    GRADUATED,
    LOSS_COLUMN,
    PERSON_ID_COLUMN,
    DIM_SEMESTER,
    DIM_STUDENT,
    TABLES,
)
from termwise.plans.cleaning.audit import audit_cleaning
from termwise.plans.cleaning.standardize import standardize
from termwise.plans.cleaning.steps import trace_duplicates
from termwise.plans.deliveries.drift import compute_label_drift
from termwise.plans.deliveries.keys import resolve_delivery_keys
from termwise.plans.finance.loss import compute_tuition_growth
from termwise.plans.integrity import preflight
from termwise.plans.integrity.rules import find_rule_violations
from termwise.plans.modeling.money import compute_loss_by_scenario
from termwise.plans.profiling.columns import profile_columns
from termwise.plans.profiling.conflicts import (
    find_conflicting_duplicates,
    find_shared_id_numbers,
)
from termwise.plans.reporting.reports import shares
from termwise.plans.retention import factors, outlook, over_time, paths
from termwise.records import DELIVERY_SCHEMA
from termwise.warehouse import DROPOUT_DATE_COL, END, START_DATE_COL, Warehouse
from tests.support import create_df, create_raw_df, build_test_warehouse, collect_tuples

DROPPED_OUT = {"dropped": True}


def record(number: int | None, level: int | None, **fields) -> dict:
    return {"identificacion": number, "semestre": level, **fields}


def student(name: str, *terms: dict) -> list[dict]:
    return [
        {"student": name, "level": level, **term} for level, term in enumerate(terms, 1)
    ]


def build_pending_load(spark, students=(), facts=()) -> dict:
    def create_numbered_df(table_name, rows):
        numbered_rows = (
            {"linea": line_number, **row} for line_number, row in enumerate(rows, 1)
        )
        return create_df(
            spark, f"linea bigint, {TABLES[table_name].unrounded_schema}", numbered_rows
        ).drop("id_hecho")

    return {
        DIM_STUDENT: create_numbered_df(DIM_STUDENT, students),
        FACT_ENROLLMENT: create_numbered_df(FACT_ENROLLMENT, facts),
    }


def test_foreign_keys_resolve_against_referenced_table_or_pending_rows(spark):
    warehouse = build_test_warehouse(spark, {})
    gender_id = warehouse["d_genero"].first().id_genero
    students = [
        {
            "id_alumno": 9,
            "id_genero": gender_id,
            "id_ciudad": gender_id,
            "id_fecha_creacion": 1,
        }
    ]
    pending = build_pending_load(
        spark,
        students,
        [
            {"id_alumno": 9},
            {"id_alumno": 0},
            {"id_alumno": 0, START_DATE_COL: 20200202},
        ],
    )
    assert collect_tuples(
        preflight.find_unresolved_foreign_keys(warehouse, pending)
    ) == [
        (DIM_STUDENT, "id_ciudad", gender_id, 1),
        (FACT_ENROLLMENT, "id_alumno", 0, 2),
        (FACT_ENROLLMENT, START_DATE_COL, 20200202, 1),
    ]


def test_required_columns_count_nulls_but_not_empty_strings(spark):
    pending = build_pending_load(spark, [{PERSON_ID_COLUMN: ""}, {}, {}])
    null_counts = {
        row[:2]: row[2:]
        for row in collect_tuples(
            preflight.count_required_nulls(build_test_warehouse(spark, {}), pending)
        )
    }
    assert len(null_counts) == 23 and null_counts[FACT_ENROLLMENT, "activo"] == (
        1,
        0,
        None,
    )
    assert (
        null_counts[DIM_STUDENT, PERSON_ID_COLUMN],
        null_counts[DIM_STUDENT, "activo"],
    ) == ((4, 2, 2), (4, 3, 1))


def test_declared_types_round_half_away_from_zero_or_overflow(spark):
    facts = [
        {GRADE_COLUMN: 4.25},
        {GRADE_COLUMN: 99.95},
        {GRADE_COLUMN: 4.2, LOSS_COLUMN: -1.005},
        {DEBT_COLUMN: math.nan},
        {DEBT_COLUMN: 9_999_999_999.99},
    ]
    pending = build_pending_load(
        spark, [{"telefono": "🎓" * 50}, {"telefono": "x" * 51}], facts
    )
    assert collect_tuples(
        preflight.find_type_violations(pending[DIM_STUDENT], DIM_STUDENT)
    ) == [(2, "telefono", "too_long", None)]
    assert collect_tuples(
        preflight.find_type_violations(pending[FACT_ENROLLMENT], FACT_ENROLLMENT)
    ) == [
        (1, GRADE_COLUMN, "rounded", Decimal("4.3")),
        (2, GRADE_COLUMN, "overflow", None),
        (3, LOSS_COLUMN, "rounded", Decimal("-1.01")),
        (4, DEBT_COLUMN, "overflow", None),
    ]


def test_rule_violations_report_the_violating_key(spark):
    duplicate_facts = [{"student": "a", LOSS_COLUMN: 5, **DROPPED_OUT}] * 2
    warehouse = build_test_warehouse(
        spark,
        *duplicate_facts,
        {LOSS_COLUMN: 1},
        {END: 20200131},
        {END: 20200229, **DROPPED_OUT},
        {END: 20200201},
    )
    assert collect_tuples(find_rule_violations(warehouse)) == [
        ("charged_twice", "a"),
        ("current_versions", "a"),
        ("dropout_outside_term", "5"),
        ("ends_before_start", "4"),
        ("loss_without_dropout", "3"),
        ("repeated_level", "a"),
    ]


def test_audit_counts_standardization_outcomes_per_column(spark):
    first_record = record(1, 1, telefono="nan", edad="61", ciudad="???")
    raw_df = create_raw_df(
        spark, first_record, record(1, 2, telefono="300", edad="veinte"), record(1, 2)
    )
    audit_by_column = {
        row[0]: row[1:] for row in collect_tuples(audit_cleaning(raw_df))
    }
    assert audit_by_column["telefono"] == (1, 1, 0, 2, 0, 3, 2, 1)
    assert audit_by_column["edad"] == (1, 1, 1, 0, 2, 3, 2, 1)
    assert audit_by_column["ciudad"] == (2, 0, 0, 2, 2, 3, 2, 1)


def test_deduplication_keeps_most_complete_row_and_earliest_on_ties(
    spark, either_route
):
    raw_df = create_raw_df(
        spark, record(1, 1), record(1, 1, ciudad=""), record(1, 1, edad="x"), {}, {}
    )
    assert collect_tuples(
        trace_duplicates(raw_df), "fila", "score", "kept_fila", "kept", "group_rows"
    ) == [
        (1, 2, 2, False, 3),
        (2, 3, 2, True, 3),
        (3, 3, 2, False, 3),
        (4, 0, 4, True, 2),
        (5, 0, 4, False, 2),
    ]


def test_column_profiles_compare_values_exactly(spark):
    records = [
        {"edad": "20", "ciudad": "cali", "motivo": "2020-02-29"},
        {"edad": " 3.5", "ciudad": "Cali"},
        {},
    ]
    raw_df = create_raw_df(spark, *records)
    profiles = {row[0]: row[1:] for row in collect_tuples(profile_columns(raw_df))}
    assert len(profiles) == 22 and profiles["mora"] == (
        3,
        0,
        0,
        0,
        None,
        None,
        None,
        "empty",
    )
    assert profiles["edad"] == (1, 2, 2, 0, 4, " 3.5", 1, "number")
    assert profiles["ciudad"] == (1, 2, 0, 0, 4, "Cali", 1, "text")
    assert profiles["motivo"] == (2, 1, 0, 1, 10, "2020-02-29", 1, "date")


def test_duplicate_conflicts_compare_parsed_values_not_raw_strings(spark):
    raw_df = create_raw_df(
        spark,
        *(
            record(1, 1, valor_semestre=tuition, fecha_desercion="3999-12-31")
            for tuition in ("3", "3.0", "x")
        ),
        *(record(2, 1, valor_semestre=tuition) for tuition in ("-5", "7")),
        *(
            record(3, 1, fecha_desercion=dropout_date)
            for dropout_date in ("2020-03-01", None)
        ),
        *(record(4, None, promedio=grade) for grade in ("1", "2")),
    )
    assert collect_tuples(find_conflicting_duplicates(raw_df)) == [
        (2, 1, 2, 2, 0, 0, -5, 7),
        (3, 1, 2, 0, 0, 1, None, None),
    ]


def test_id_number_with_two_birth_dates_is_flagged_as_shared(spark):
    birth_records = [
        (1, 1, "2001-01-01"),
        (1, 1, "2000-01-01"),
        (1, None, "x"),
        (2, 1, "2000-01-01"),
        (2, 2, "3999-12-31"),
    ]
    raw_df = create_raw_df(
        spark,
        *(
            record(id_number, level, fecha_nacimiento=birth_date)
            for id_number, level, birth_date in birth_records
        ),
    )
    assert collect_tuples(find_shared_id_numbers(raw_df)) == [
        (1, 2, date(2000, 1, 1), 1, 3, 1)
    ]


def test_loss_scenarios_vary_tuition_growth_and_program_length(spark):
    dropout_fields = {"carrera": "artes", "fecha_desercion": "2020-03-01"}
    retained_record = record(3, 1, carrera="x")
    raw_df = create_raw_df(
        spark,
        record(1, 8, valor_semestre="100", **dropout_fields),
        record(2, 8, **dropout_fields),
        retained_record,
    )
    loss_by_scenario = {
        row[1:3]: row[3:]
        for row in collect_tuples(compute_loss_by_scenario(standardize(raw_df)))
    }
    assert len(loss_by_scenario) == 12 and (
        loss_by_scenario[8, 8],
        loss_by_scenario[0, 12],
    ) == ((0, 0), (1, 400))
    assert loss_by_scenario[8, 10] == (1, pytest.approx(108 + 116.64))


def test_shares_use_dropouts_as_denominator_except_for_reasons(spark):
    warehouse = build_test_warehouse(
        spark,
        *[DROPPED_OUT | {"genero": "f"}] * 2,
        DROPPED_OUT,
        *[{"id_motivo": None}] * 4,
    )
    assert collect_tuples(shares(warehouse)) == [
        ("genero", "f", 2, Decimal("66.7")),
        ("genero", "x", 1, Decimal("33.3")),
        ("jornada", "x", 3, 100),
        ("motivo", "x", 3, Decimal("42.86")),
    ]


def test_delivery_keys_resolve_by_cleaned_label_and_default_to_zero(spark):
    warehouse = build_test_warehouse(
        spark, *[{"student": "7", "carrera": "musica", "level": 3}] * 2
    )
    matching_record = record(
        7, 3, novedad_id=1, carrera=" Música", valor_semestre="100"
    )
    deliveries_df = create_df(
        spark,
        DELIVERY_SCHEMA,
        [
            matching_record,
            matching_record,
            record(8, 3, novedad_id=2, valor_semestre="100.001"),
        ],
    )
    program_id = warehouse["d_carrera"].first().id_carrera
    assert collect_tuples(resolve_delivery_keys(warehouse, deliveries_df)) == [
        (1, 2, program_id, 3, 0, 0, 2),
        (2, 0, 0, 0, 0, 0, 5),
    ]


def test_label_drift_is_total_variation_distance(spark):
    history_df = create_raw_df(
        spark, *({"ciudad": city} for city in ("Cali", "cali", "cali", "Neiva"))
    )
    cities = [(1, "CALI"), (2, "Pasto"), (2, "Pasto")]
    delivery_records = [
        {"novedad_id": key, "lote": 1, "ciudad": city} for key, city in cities
    ]
    drift_df = compute_label_drift(
        history_df, create_df(spark, DELIVERY_SCHEMA, delivery_records), ["ciudad"]
    )
    assert collect_tuples(drift_df) == [(1, "ciudad", 2, 50, 1, "pasto")]


def test_dropout_trends_account_for_calendar_terms_without_facts(spark):
    facts = [
        {START_DATE_COL: 20200201, **DROPPED_OUT},
        {START_DATE_COL: 20200630},
        {START_DATE_COL: 20210201},
        {START_DATE_COL: 20220701, **DROPPED_OUT},
    ]
    assert collect_tuples(
        over_time.compute_dropout_rate_by_term(build_test_warehouse(spark, *facts))
    ) == [
        ("x", 20201, 2, 1, 50, None, 50),
        ("x", 20211, 1, 0, 0, 50, pytest.approx(100 / 3)),
        ("x", 20222, 1, 1, 100, None, 50),
    ]


def test_segments_require_at_least_thirty_students(spark):
    students = [{"genero": "f", "dropped": i < 9} for i in range(30)] + [
        {"genero": "m"}
    ] * 15
    segments_df = factors.compute_segment_risks(
        build_test_warehouse(spark, *students), ("genero", "jornada")
    )
    assert collect_tuples(segments_df) == [
        (None, "x", 45, 9, 20, 1, False),
        ("f", None, 30, 9, 30, 1.5, True),
        ("f", "x", 30, 9, 30, 1.5, True),
    ]


def test_change_effects_use_outcome_of_later_fact_across_level_gaps(spark):
    terms = student("a", {"estrato": "2"}, {"estrato": "1", "level": 4, **DROPPED_OUT})
    terms += student("b", {"estrato": "2", **DROPPED_OUT}, {"estrato": "1"})
    effects_df = paths.compute_change_effects(build_test_warehouse(spark, *terms))
    assert collect_tuples(effects_df.filter("attribute = 'estrato'")) == [
        ("estrato", "2", "1", 2, 1, 50)
    ]


def test_transfers_skip_facts_without_a_program(spark):
    terms = student("a", DROPPED_OUT, {"id_carrera": None}, {"carrera": "y"})
    terms += student("b", {}, {"carrera": "z"}, {"carrera": "z", **DROPPED_OUT})
    flows_df = paths.compute_transfer_flows(build_test_warehouse(spark, *terms))
    assert collect_tuples(flows_df) == [
        ("x", "y", 1, 1, 1, 0, 50),
        ("x", "z", 1, 1, 0, 1, 50),
    ]


def test_dropout_weeks_are_relative_to_term_start(spark):
    warehouse = build_test_warehouse(
        spark,
        *(
            {DROPOUT_DATE_COL: date_key}
            for date_key in (20190101, 20200201, 20200207, 20200208)
        ),
        {},
    )
    assert collect_tuples(over_time.count_dropouts_by_week(warehouse)) == [
        ("x", 0, 1, 25),
        ("x", 1, 2, 75),
        ("x", 2, 1, 100),
    ]


def test_trajectory_status_comes_from_last_fact(spark):
    terms = student(
        "a",
        {GRADE_COLUMN: 3, DEBT_COLUMN: 7, **DROPPED_OUT},
        {GRADE_COLUMN: 0},
        {GRADE_COLUMN: 4, "carrera": "y", "motivo": GRADUATED},
    )
    warehouse = build_test_warehouse(
        spark,
        *terms,
        *student("b", {"motivo": GRADUATED, **DROPPED_OUT}),
        *student("c", {}),
    )
    assert collect_tuples(paths.summarize_trajectories(warehouse)) == [
        ("a", 3, 1, 3, 2, 1, 3.5, 7, "graduated"),
        ("b", 1, 1, 1, 1, 1, None, None, "dropped"),
        ("c", 1, 1, 1, 1, 0, None, None, "open"),
    ]


def test_student_is_inactive_after_two_absent_terms(spark):
    excluded_facts = [
        DROPPED_OUT,
        {"motivo": GRADUATED},
        {START_DATE_COL: 20200801},
        {START_DATE_COL: 20210201},
    ]
    warehouse = build_test_warehouse(
        spark, {"student": "gone", "id_motivo": None, DEBT_COLUMN: 5}, *excluded_facts
    )
    assert collect_tuples(over_time.find_inactive_students(warehouse)) == [
        ("gone", 20201, 2, "x", 5)
    ]


def test_reenrollment_is_next_fact_after_dropout(spark):
    warehouse = build_test_warehouse(
        spark,
        *student(
            "a",
            {LOSS_COLUMN: 9, **DROPPED_OUT},
            {START_DATE_COL: 20200311},
            DROPPED_OUT,
        ),
    )
    assert collect_tuples(paths.find_reenrollments(warehouse)) == [
        (1, "a", 2, 10, 9, 2, 200),
        (3, "a", None, None, None, 0, 0),
    ]


def test_time_to_degree_is_measured_in_calendar_terms(spark):
    terms = student("on time", {}, {START_DATE_COL: 20240801, "motivo": GRADUATED})
    terms += student("late", {}, {START_DATE_COL: 20250201, "motivo": GRADUATED})
    warehouse = build_test_warehouse(spark, *terms, {}, {}, {"level": 2})
    assert collect_tuples(outlook.compute_completion_by_cohort(warehouse)) == [
        ("x", 2020, 4, 2, 1, 10.5, 50)
    ]


def test_tuition_growth_is_measured_between_adjacent_levels(spark):
    tables = build_test_warehouse(
        spark, *student("a", {}, {}, {}, {}, {}, {"level": 7})
    ).tables()
    tuition_by_level = {1: 100, 2: 100, 3: 105, 4: 126, 5: 252, 7: 1}
    semesters = [
        {"id_semestre": level, "semestre": level, "valor": tuition}
        for level, tuition in tuition_by_level.items()
    ]
    warehouse = Warehouse.of(
        tables
        | {DIM_SEMESTER: create_df(spark, TABLES[DIM_SEMESTER].schema, semesters)}
    )
    assert collect_tuples(compute_tuition_growth(warehouse)) == [("x", 4, 0, 5, 20, 50)]
