"""Tests for the dimensional model's financial measures."""

from datetime import date

import pytest

from termwise.model import DEBT_COLUMN, LOSS_COLUMN
from termwise.plans.cleaning.standardize import standardize
from termwise.plans.modeling.money import (
    LossAssumptions,
    with_projected_loss,
    with_running_debt,
)
from termwise.sources.storage import materialize
from tests.support import column, create_raw_df


def create_single_student_df(spark, *terms):
    return materialize(
        standardize(
            create_raw_df(spark, *({"identificacion": 1} | term for term in terms))
        ),
        "sample",
    )


def test_debt_accumulates_until_a_term_is_paid(spark):
    terms = [(5, "True", "400"), (1, "1", "100"), (2, "1.0", "200"), (3, "Sí", "300")]
    df = create_single_student_df(
        spark,
        *(
            {"semestre": semester, "mora": flag, "valor_semestre": fee}
            for semester, flag, fee in terms
        )
    )
    assert column(with_running_debt(df), DEBT_COLUMN, "semestre") == [100, 300, 0, 400]


def test_projected_loss_sums_compounded_tuition_of_remaining_terms(spark):
    dropout = {"fecha_desercion": "2020-03-01", "valor_semestre": "1000000"}
    half_cent_tie = dropout | {"semestre": 5, "valor_semestre": "2000000"}
    retained = {"semestre": 2, "valor_semestre": "1000000"}
    dropouts = (
        dropout | {"semestre": semester} for semester in (11, 10, 9, 8, 1, None)
    )
    df = create_single_student_df(spark, *dropouts, half_cent_tie, retained)
    assert column(with_projected_loss(df), LOSS_COLUMN) == [
        0,
        0,
        1050000,
        2152500,
        11577892.54,
        14917126.52,
        11603825.62,
        0,
    ]
    assert column(with_projected_loss(df, LossAssumptions(12, 0)), LOSS_COLUMN)[:2] == [
        1000000,
        2000000,
    ]


def test_projected_loss_does_not_hang_on_extreme_semester(spark):
    df = create_single_student_df(
        spark, {"semestre": -(2**31), "fecha_desercion": "2020-03-01"}
    )
    assert column(with_projected_loss(df), LOSS_COLUMN) == [0]
