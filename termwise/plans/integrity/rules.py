"""Business rules that no declared constraint enforces, but whose violation distorts the reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.dates import is_valid_date_key
from termwise.model import DEBT_COLUMN, LOSS_COLUMN, PERSON_ID_COLUMN, DIM_STUDENT
from termwise.operators.frames import unpivot_columns, union_all
from termwise.plans.modeling.money import LossAssumptions
from termwise.records import LEVEL_COL, UNKNOWN_NUMBER
from termwise.sources.storage import materialize
from termwise.warehouse import (
    DROPOUT_DATE_COL,
    DROPPED_COL,
    END,
    START_DATE_COL,
    Warehouse,
    student_history_window,
)


def find_rule_violations(warehouse: Warehouse) -> DataFrame:
    """Return one row per violated ``rule`` and ``offender``, which is a student's person ID or a fact key."""
    return union_all(
        [
            _check_version_rules(warehouse),
            _check_student_rules(warehouse),
            _check_fact_rules(warehouse),
        ]
    )


def find_measure_mismatches(
    warehouse: Warehouse, assumptions: LossAssumptions = LossAssumptions()
) -> DataFrame:
    """Return every stored loss or debt that does not match its expected value to the cent, with its ``problem``.

    The loss is recomputed from the level and tuition. A debt must be either 0 or the term's tuition plus
    the balance brought forward: that of the student's nearest lower level, or 0 if there is none.
    ``problem`` is ``missing``, ``misstated``, or the reason the amount cannot be verified: ``no_semester``,
    ``no_student`` or ``no_earlier_balance``.
    """
    facts = warehouse.facts(optional=[PERSON_ID_COLUMN, LEVEL_COL]).withColumn(
        "tuition", F.col("valor").cast("double")
    )
    expected_loss = F.when(
        ~F.col(DROPPED_COL) | F.isnotnull(LEVEL_COL),
        assumptions.loss("tuition", DROPPED_COL),
    )
    facts = materialize(
        facts.select(
            "id_hecho",
            PERSON_ID_COLUMN,
            LEVEL_COL,
            "valor",
            LOSS_COLUMN,
            DEBT_COLUMN,
            expected_loss.alias("loss"),
        ),
        "facts",
    )
    balances = (
        facts.dropna(subset=[PERSON_ID_COLUMN, LEVEL_COL])
        .groupBy(PERSON_ID_COLUMN, LEVEL_COL)
        .agg(F.max_by(DEBT_COLUMN, "id_hecho").alias(DEBT_COLUMN))
    )
    opening_balances = balances.select(
        PERSON_ID_COLUMN,
        LEVEL_COL,
        F.lag(DEBT_COLUMN, default=0).over(student_history_window()).alias("forward"),
    )

    expected_debt_expr = f"double(if({DEBT_COLUMN} = 0, 0, forward + valor))"
    measures = facts.join(
        materialize(opening_balances, "balances"), [PERSON_ID_COLUMN, LEVEL_COL], "left"
    ).selectExpr(
        "*",
        f"stack(2, 'loss', {LOSS_COLUMN}, loss, 'debt', {DEBT_COLUMN}, {expected_debt_expr}) AS (measure, stored, expected)",
    )
    problem_expr = f"""
        CASE WHEN stored IS NULL THEN 'missing'
             WHEN expected IS NOT NULL THEN if(abs(stored - expected) < 0.005, NULL, 'misstated')
             WHEN {LEVEL_COL} IS NULL THEN 'no_semester'
             WHEN {PERSON_ID_COLUMN} IS NULL THEN 'no_student'
             ELSE 'no_earlier_balance' END AS problem
    """
    classified = measures.selectExpr(
        "id_hecho", PERSON_ID_COLUMN, "measure", "stored", "expected", problem_expr
    )
    return classified.filter("problem IS NOT NULL")


def _check_version_rules(warehouse: Warehouse) -> DataFrame:
    students = (
        warehouse[DIM_STUDENT]
        .groupBy(PERSON_ID_COLUMN)
        .agg(F.count_if("activo").alias("current"))
    )
    return _select_violations(
        students, PERSON_ID_COLUMN, {"current_versions": F.expr("current != 1")}
    )


def _check_student_rules(warehouse: Warehouse) -> DataFrame:
    students = (
        warehouse.facts(PERSON_ID_COLUMN, optional=[LEVEL_COL])
        .groupBy(PERSON_ID_COLUMN, LEVEL_COL)
        .agg(
            F.expr(f"count_if({LEVEL_COL} != {UNKNOWN_NUMBER}) AS facts"),
            F.expr(f"count_if({LOSS_COLUMN} > 0) AS charges"),
        )
        .groupBy(PERSON_ID_COLUMN)
        .agg(F.expr("max(facts) AS most_per_level"), F.expr("sum(charges) AS charges"))
    )
    rules = {
        "repeated_level": F.expr("most_per_level > 1"),
        "charged_twice": F.expr("charges > 1"),
    }
    return _select_violations(students, PERSON_ID_COLUMN, rules)


def _check_fact_rules(warehouse: Warehouse) -> DataFrame:
    date_keys = {"began": START_DATE_COL, "ended": END, "left_on": DROPOUT_DATE_COL}
    facts = warehouse.facts().withColumns(
        {
            name: F.when(is_valid_date_key(key), F.col(key))
            for name, key in date_keys.items()
        }
    )
    rules = {
        "loss_without_dropout": F.expr(f"{LOSS_COLUMN} > 0 AND NOT dropped"),
        "ends_before_start": F.expr("ended < began"),
        "dropout_outside_term": F.expr("left_on < began OR left_on > ended"),
    }
    return _select_violations(facts, "id_hecho", rules)


def _select_violations(
    df: DataFrame, id_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    violations = df.select(id_col, unpivot_columns(rules, "rule", "broken")).filter(
        "broken"
    )
    return violations.selectExpr("rule", f"string({id_col}) AS offender")
