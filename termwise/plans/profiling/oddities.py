"""Anomaly detection for records whose values are individually valid but implausible in combination.

Expected combinations are learned from the data. Each check counts how often a value occurs in a
context, such as a tuition amount within a program. A value's rarity is the frequency of the context's
most common value divided by its own, and its anomaly score is the log2 of that ratio. This assumes no
particular distribution, and frequent placeholder values do not mask real data entry errors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.parsing import parse_number, parse_non_sentinel_date
from termwise.functions.text import normalize_text
from termwise.operators.joins import broadcast_if_small
from termwise.operators.numbering import with_row_numbers
from termwise.plans.cleaning.standardize import parse_valid_age, parse_valid_tuition
from termwise.records import ENROLLMENT_KEY, LEVEL_COL, ROW_COL
from termwise.sources.storage import materialize


@dataclass(frozen=True)
class _AnomalyCheck:
    """SQL expressions for a binned value and its context, plus the columns to report as evidence.

    A bin's frequency includes its two adjacent bins, so a value is not flagged as rare merely
    because it falls just past a bin boundary.
    """

    value: str
    evidence: tuple[str, ...]
    context: str = "''"


_ANOMALY_CHECKS = {
    "age_for_birth_date": _AnomalyCheck(
        "floor((age - months_between(began, born) / 12) / 2)", ("age", "born", "began")
    ),
    "age_for_document": _AnomalyCheck(
        "floor(age / 15)", ("age", "document"), "document"
    ),
    "tuition_for_program": _AnomalyCheck(
        "floor(log2(tuition))", ("tuition", "program"), "program"
    ),
    "grade_for_failed_courses": _AnomalyCheck(
        "floor(grade)", ("grade", "failed"), "failed"
    ),
    "level_for_time_enrolled": _AnomalyCheck(
        f"floor(greatest({LEVEL_COL} - months_between(began, entered) / 6, 0) / 4)",
        (LEVEL_COL, "entered", "began"),
    ),
    "length_of_term": _AnomalyCheck(
        "floor(datediff(ended, began) / 30)", ("began", "ended")
    ),
    "dropout_date_for_term": _AnomalyCheck(
        "2 * (int(left_on > ended) - int(left_on < began))",
        ("left_on", "began", "ended"),
    ),
    "dropout_for_reason": _AnomalyCheck(
        "2 * int(left_on IS NOT NULL)", ("left_on", "reason"), "reason"
    ),
}


def find_anomalous_records(raw_df: DataFrame, min_rarity: float = 50) -> DataFrame:
    """Rank records that have a value at least ``min_rarity`` times rarer than the most common one in its context.

    Records are ranked by descending ``score``, the sum of those values' anomaly scores. ``reasons`` lists
    the failed checks, most severe first, and ``evidence`` shows the input values of each.
    """
    stack_args = ", ".join(
        f"'{name}', {check.context}, double({check.value})"
        for name, check in _ANOMALY_CHECKS.items()
    )
    check_values = (
        materialize(_extract_check_inputs(raw_df), "readings")
        .selectExpr(
            "*",
            f"stack({len(_ANOMALY_CHECKS)}, {stack_args}) AS (check, context, value)",
        )
        .filter("context IS NOT NULL AND value IS NOT NULL")
    )
    anomalies = (
        check_values.join(
            broadcast_if_small(_find_rare_values(check_values, min_rarity)),
            ["check", "context", "value"],
        )
        .withColumn("evidence", _build_evidence_column())
        .groupBy(ROW_COL, *ENROLLMENT_KEY)
        .agg(
            F.expr("double(sum(cast(log2(rarity) AS decimal(8,3)))) AS score"),
            F.expr(
                "sort_array(collect_list(struct(-rarity, check, evidence))) AS found"
            ),
        )
    )
    return with_row_numbers(
        anomalies, [F.desc("score"), ROW_COL], "position"
    ).selectExpr(
        "position",
        ROW_COL,
        *ENROLLMENT_KEY,
        "score",
        "array_join(found.check, ', ') AS reasons",
        "array_join(found.evidence, '; ') AS evidence",
    )


def _find_rare_values(check_values: DataFrame, min_rarity: float) -> DataFrame:
    context_window = Window.partitionBy("check", "context")
    counts = (
        check_values.groupBy("check", "context", "value")
        .count()
        .withColumn(
            "support",
            F.sum("count").over(context_window.orderBy("value").rangeBetween(-1, 1)),
        )
        .withColumn("rarity", F.max("support").over(context_window) / F.col("support"))
    )
    return materialize(counts.filter(F.col("rarity") >= min_rarity), "rare-values")


def _build_evidence_column() -> Column:
    def build_evidence_sql(check: _AnomalyCheck) -> str:
        return " || ', ' || ".join(
            f"'{name} ' || coalesce(string({name}), 'none')" for name in check.evidence
        )

    when_clauses = " ".join(
        f"WHEN '{name}' THEN {build_evidence_sql(check)}"
        for name, check in _ANOMALY_CHECKS.items()
    )
    return F.expr(f"CASE check {when_clauses} END")


def _extract_check_inputs(raw_df: DataFrame) -> DataFrame:
    """Parse the columns used by the checks. Values that fail range validation become null and skip their checks."""
    input_columns = {
        "age": parse_valid_age(),
        "tuition": parse_valid_tuition(),
        "grade": parse_number("promedio"),
        "born": parse_non_sentinel_date("fecha_nacimiento"),
        "entered": parse_non_sentinel_date("fecha_inicio_estudios"),
        "began": parse_non_sentinel_date("fecha_inicio_semestre"),
        "ended": parse_non_sentinel_date("fecha_final_semestre"),
        "left_on": parse_non_sentinel_date("fecha_desercion"),
        "document": normalize_text("tipo_identificacion"),
        "program": normalize_text("carrera"),
        "reason": normalize_text("motivo"),
        "failed": normalize_text("cantidad_materias_perdidas"),
    }
    return raw_df.select(
        ROW_COL,
        *ENROLLMENT_KEY,
        *(column.alias(name) for name, column in input_columns.items()),
    )
