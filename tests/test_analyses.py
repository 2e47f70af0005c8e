"""Tests for the retention and finance analyses, using cases small enough to verify by hand."""

from datetime import date

import pytest

from termwise.model import (
    DEBT_COLUMN,
    GRADE_COLUMN,
    GRADUATED,
    LOSS_COLUMN,
    PERSON_ID_COLUMN,
)
from termwise.plans.finance.debt import (
    compute_debt_by_term,
    compute_debt_spells,
    compute_roll_rates,
)
from termwise.plans.finance.loss import rank_students_by_loss
from termwise.plans.integrity.rules import find_measure_mismatches
from termwise.plans.retention import factors, outlook, over_time, paths
from termwise.warehouse import DROPOUT_DATE_COL, END, START_DATE_COL
from tests.support import build_test_warehouse, collect_tuples


def student(name: str, *terms: dict, first_level: int = 1) -> list[dict]:
    return [
        {"student": name, "level": level, **term}
        for level, term in enumerate(terms, first_level)
    ]


def test_history_keeps_latest_fact_per_valid_level(spark):
    warehouse = build_test_warehouse(
        spark, *({"student": "a", "level": level} for level in (-1, 1, 1, 3))
    )
    assert collect_tuples(warehouse.histories(), "semestre", "id_hecho") == [
        (1, 3),
        (3, 4),
    ]


def test_returning_student_counts_in_original_cohort(spark):
    facts = student(
        "a", {START_DATE_COL: 20200701}, {START_DATE_COL: 20220101}
    ) + student("b", {START_DATE_COL: 20201231})
    assert collect_tuples(
        over_time.compute_retention_by_cohort(
            build_test_warehouse(spark, *facts, *facts)
        )
    ) == [
        (20202, 0, 2, 2, 0, 100),
        (20202, 3, 2, 1, 0, 50),
    ]


def test_overlapping_enrollments_count_student_once_and_end_at_dropout(spark):
    facts = student(
        "a",
        {START_DATE_COL: 20200101, END: 20200103},
        {START_DATE_COL: 20200102, END: 20200102},
    )
    facts += student(
        "b",
        {START_DATE_COL: 20200103, END: 20200601, DROPOUT_DATE_COL: 20200104},
        {START_DATE_COL: 20200109, END: 20200108},
    )
    assert collect_tuples(
        over_time.count_active_students_by_day(build_test_warehouse(spark, *facts)),
        "fecha",
        "students",
    ) == [
        (date(2020, 1, day), student_count)
        for day, student_count in [(1, 1), (2, 1), (3, 2), (4, 1)]
    ]


def test_late_entrants_are_not_at_risk_before_entry(spark):
    facts = (
        student("a", {"dropped": True})
        + student("b", {}, {})
        + student("c", {"dropped": True}, first_level=2)
    )
    survival_df = outlook.compute_survival_curve(build_test_warehouse(spark, *facts))
    assert collect_tuples(
        survival_df, "semestre", "at_risk", "censored", "survival"
    ) == [(1, 2, 0, 0.5), (2, 2, 1, 0.25)]


def test_outcome_probabilities_propagate_across_transfers_and_many_levels(spark):
    long_history = student("a", {"carrera": "artes"}, *[{}] * 13, {"motivo": GRADUATED})
    warehouse = build_test_warehouse(
        spark, *long_history, *student("b", {"dropped": True}, first_level=14)
    )
    outcomes_df = outlook.compute_outcome_probabilities(warehouse).filter(
        "carrera = 'artes'"
    )
    assert collect_tuples(outcomes_df) == [("artes", 1, 1, 0.5, 0.5)]


def test_tied_grades_are_flagged_only_if_all_fit_in_bottom_decile(spark):
    def count_warnings(*grades: float) -> int:
        return paths.find_grade_warnings(
            build_test_warehouse(spark, *({GRADE_COLUMN: grade} for grade in grades))
        ).count()

    assert count_warnings(1, *[4] * 9) == 1
    assert count_warnings(1, 1, *[4] * 8) == 0


def test_larger_first_level_raises_dropout_rate_through_mix_effect_only(spark):
    def make_term_facts(
        start_date_key: int, first_level_pairs: int, senior_count: int
    ) -> list[dict]:
        facts = [{"dropped": True}, {}] * first_level_pairs + [
            {"level": 5}
        ] * senior_count
        return [fact | {START_DATE_COL: start_date_key} for fact in facts]

    changes_df = factors.decompose_rate_changes(
        build_test_warehouse(
            spark, *make_term_facts(20200201, 1, 6), *make_term_facts(20210201, 3, 2)
        ),
        ["semestre"],
    )
    assert collect_tuples(changes_df) == [(20211, "semestre", 37.5, 12.5, 25, 0)]


def test_adjusted_ratio_controls_for_student_mix(spark):
    high_risk = [{"dropped": True}, {}]
    low_risk = [{"level": 5}]
    facts = (
        [fact | {"carrera": "artes"} for fact in high_risk * 3 + low_risk]
        + high_risk
        + low_risk * 5
    )
    assert collect_tuples(
        factors.compute_adjusted_ratios(build_test_warehouse(spark, *facts)),
        "dropouts",
        "ratio",
    ) == [(1, 1), (3, 1)]


def test_association_requires_two_categories_and_two_outcomes(spark):
    warehouse = build_test_warehouse(
        spark, *[{"jornada": "noche", "dropped": True}, {}] * 2
    )
    assert collect_tuples(
        factors.compute_dropout_associations(warehouse, ["genero", "jornada"])
    ) == [
        ("genero", 4, 1, None, None),
        ("jornada", 4, 2, 4, 1),
    ]


def test_debt_spells_and_roll_rates_are_consistent(spark):
    warehouse = build_test_warehouse(
        spark,
        *student(
            "a",
            {DEBT_COLUMN: 100},
            {DEBT_COLUMN: 200},
            {},
            {DEBT_COLUMN: 100, "dropped": True},
        ),
    )
    assert collect_tuples(compute_debt_spells(warehouse)) == [
        ("a", 1, 2, 2, 200, "cleared"),
        ("a", 4, 4, 1, 100, "dropped"),
    ]
    assert collect_tuples(
        compute_roll_rates(warehouse), "terms_in_debt", "paid", "carried", "dropped"
    ) == [(1, 0, 1, 1), (2, 1, 0, 0)]


def test_balance_carries_forward_across_enrollment_gaps(spark):
    facts = student(
        "a",
        {START_DATE_COL: 20200201, DEBT_COLUMN: 100},
        {START_DATE_COL: 20220201, DEBT_COLUMN: 0},
    ) + student("b", {START_DATE_COL: 20210201})
    debt_df = compute_debt_by_term(build_test_warehouse(spark, *facts))
    assert collect_tuples(debt_df, "term", "debt", "carried_debt") == [
        (20201, 100, 0),
        (20211, 100, 100),
    ]


def test_loss_ranking_sums_per_student_and_breaks_ties_by_id(spark):
    losses = [("b", 30), ("a", 10), ("a", 20), ("c", 40), ("d", 0)]
    warehouse = build_test_warehouse(
        spark,
        *(
            {"student": name, LOSS_COLUMN: loss, "dropped": True}
            for name, loss in losses
        ),
    )
    assert collect_tuples(
        rank_students_by_loss(warehouse), "position", PERSON_ID_COLUMN, "cumulative_pct"
    ) == [
        (1, "c", pytest.approx(40)),
        (2, "a", pytest.approx(70)),
        (3, "b", pytest.approx(100)),
    ]


def test_balance_inconsistent_with_previous_balance_is_misstated(spark):
    facts = student(
        "a", *({DEBT_COLUMN: debt, LOSS_COLUMN: 0} for debt in (100, 200, 100, 0))
    )
    assert collect_tuples(
        find_measure_mismatches(build_test_warehouse(spark, *facts))
    ) == [(3, "a", "debt", 100, 300, "misstated")]


def test_every_fact_reconciles_to_the_cent_or_is_reported_with_reason(spark):
    facts = [
        {"student": "first", DEBT_COLUMN: 999_999},
        *student(
            "skips",
            {DEBT_COLUMN: 100},
            {"level": 3, DEBT_COLUMN: 200},
            {"level": 6, DEBT_COLUMN: 777_777},
        ),
        {
            "student": "unknown level",
            "level": -1,
            "dropped": True,
            LOSS_COLUMN: 5,
            DEBT_COLUMN: 100,
        },
        *student("repeated", {LOSS_COLUMN: 7}, {"level": 1}),
        {"student": "close", "level": 9, "dropped": True, LOSS_COLUMN: 105.01},
        {"id_alumno": None, DEBT_COLUMN: 100},
        {"student": "levelless", "id_semestre": None, "dropped": True},
        *student("gap", {DEBT_COLUMN: None}, {DEBT_COLUMN: 100}),
    ]
    warehouse = build_test_warehouse(
        spark, *({DEBT_COLUMN: 0, LOSS_COLUMN: 0} | fact for fact in facts)
    )
    assert collect_tuples(
        find_measure_mismatches(warehouse), "id_hecho", "measure", "expected", "problem"
    ) == [
        (1, "debt", 100, "misstated"),
        (4, "debt", 300, "misstated"),
        (5, "loss", 1491.71, "misstated"),
        (6, "loss", 0, "misstated"),
        (8, "loss", 105, "misstated"),
        (9, "debt", None, "no_student"),
        (10, "loss", None, "no_semester"),
        (11, "debt", 100, "missing"),
        (12, "debt", None, "no_earlier_balance"),
    ]
