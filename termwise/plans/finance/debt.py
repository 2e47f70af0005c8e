"""Debt over time. A fact's debt is a running balance (semi-additive), so it is never summed across a student's terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.dates import term_code
from termwise.functions.measures import sum_money, percent
from termwise.model import DEBT_COLUMN, PERSON_ID_COLUMN
from termwise.operators.dedup import highest_per_group
from termwise.operators.runs import with_run_numbers
from termwise.records import LEVEL_COL
from termwise.sources.storage import materialize
from termwise.warehouse import (
    DROPPED_COL,
    HALF_YEAR_COL,
    Warehouse,
    student_history_window,
)


def compute_debt_spells(warehouse: Warehouse) -> DataFrame:
    """Return each run of consecutive terms in debt with its outcome: cleared, dropped or open."""
    outcome = (
        F.when(~F.max("is_last"), "cleared")
        .when(F.max_by(DROPPED_COL, LEVEL_COL), "dropped")
        .otherwise("open")
    )
    spells = (
        _with_spell_numbers(warehouse).filter("owes").groupBy(PERSON_ID_COLUMN, "run")
    )
    return spells.agg(
        F.min(LEVEL_COL).alias("from_level"),
        F.max(LEVEL_COL).alias("to_level"),
        F.count("*").alias("terms"),
        F.max(DEBT_COLUMN).alias("peak_debt"),
        outcome.alias("outcome"),
    ).drop("run")


def compute_roll_rates(warehouse: Warehouse) -> DataFrame:
    """Count balances by age in terms and by outcome: paid, carried forward, lost to dropout or undecided.

    ``cure_pct`` is the percentage paid among balances with a known outcome. Its decline with age
    shows when collection stops being cost-effective.
    """
    terms = _with_spell_numbers(warehouse).withColumn(
        "owes_next", F.lead("owes").over(student_history_window())
    )
    debt_age = F.row_number().over(
        Window.partitionBy(PERSON_ID_COLUMN, "run").orderBy(LEVEL_COL)
    )
    aging_buckets = (
        terms.filter("owes")
        .withColumn("terms_in_debt", debt_age)
        .groupBy("terms_in_debt")
    )
    return aging_buckets.agg(
        F.count("*").alias("balances"),
        sum_money(DEBT_COLUMN).alias("debt"),
        F.expr("count_if(NOT owes_next) AS paid"),
        F.expr("count_if(owes_next) AS carried"),
        F.expr(f"count_if(is_last AND {DROPPED_COL}) AS dropped"),
        F.expr(f"count_if(is_last AND NOT {DROPPED_COL}) AS undecided"),
    ).withColumn("cure_pct", percent("paid", "balances - undecided"))


def compute_debt_by_term(warehouse: Warehouse) -> DataFrame:
    """Return outstanding debt per term and program, carrying forward the last balance of students not enrolled.

    A balance is valid from its term until the student's next term. Balances with the same validity
    interval are pre-aggregated, so only the totals are exploded into the terms they cover.
    """
    facts = warehouse.facts(HALF_YEAR_COL, "carrera", PERSON_ID_COLUMN)
    intervals = (
        highest_per_group(facts, [PERSON_ID_COLUMN, HALF_YEAR_COL], "id_hecho")
        .withColumn(
            "until",
            F.lead(HALF_YEAR_COL).over(
                Window.partitionBy(PERSON_ID_COLUMN).orderBy(HALF_YEAR_COL)
            ),
        )
        .groupBy("id_carrera", HALF_YEAR_COL, "until", DROPPED_COL)
        .agg(
            F.expr(f"count_if({DEBT_COLUMN} > 0) AS debtors"),
            sum_money(F.expr(f"greatest({DEBT_COLUMN}, 0)")).alias("debt"),
        )
    )
    intervals = materialize(intervals, "balance-spans")
    covered_terms_expr = f"filter(terms, term -> term >= {HALF_YEAR_COL} AND (until IS NULL OR term < until))"
    outstanding = (
        warehouse.with_attributes(intervals.filter("debtors > 0"), "carrera")
        .withColumn("terms", intervals.agg(F.collect_set(HALF_YEAR_COL)).scalar())
        .withColumn("as_of", F.explode(F.expr(covered_terms_expr)))
    )
    return outstanding.groupBy(term_code("as_of").alias("term"), "carrera").agg(
        F.sum("debtors").alias("debtors"),
        sum_money("debt").alias("debt"),
        sum_money(F.expr(f"if(as_of > {HALF_YEAR_COL}, debt, NULL)")).alias(
            "carried_debt"
        ),
        sum_money(F.expr(f"if({DROPPED_COL}, debt, NULL)")).alias("dropout_debt"),
    )


def _with_spell_numbers(warehouse: Warehouse) -> DataFrame:
    terms = warehouse.histories().withColumn(
        "owes", F.expr(f"coalesce({DEBT_COLUMN} > 0, false)")
    )
    return with_run_numbers(terms, PERSON_ID_COLUMN, LEVEL_COL, ["owes"])
