"""Dropout risk modeling: per-enrollment predictions, per-student explanations and odds ratios."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.dates import term_code
from termwise.functions.measures import MONEY_TOTAL_TYPE, percent
from termwise.model import DEBT_COLUMN, GRADE_COLUMN, PERSON_ID_COLUMN
from termwise.operators.dedup import first_per_group
from termwise.operators.frames import unpivot_columns
from termwise.operators.numbering import with_running_totals
from termwise.operators.regression import LinearModel, fit_logistic
from termwise.plans.cleaning.standardize import AgeLimits
from termwise.plans.modeling.money import LossAssumptions
from termwise.plans.prediction.features import (
    DEFAULT_CUTOFF,
    CATEGORICAL_FEATURES,
    term_openings,
    with_target_encoding,
)
from termwise.records import LEVEL_COL
from termwise.warehouse import DROPPED_COL, HALF_YEAR_COL, Warehouse

# Maps each adviser-facing label to its feature columns and a SQL expression that formats the student's value.
_FEATURE_GROUPS = {
    "earlier grades": (
        ("has_grades", "mean_grade", "last_grade"),
        "if(has_grades = 1, concat('mean ', round(mean_grade, 1), ', last ', last_grade), 'none yet')",
    ),
    "failed courses last term": (("last_failed_effect",), "last_failed"),
    "debt": (("in_debt",), "if(in_debt = 1, 'owes tuition', 'none')"),
    "earlier dropout": (("dropped_before",), "if(dropped_before = 1, 'yes', 'no')"),
    "level": ((LEVEL_COL,), f"string({LEVEL_COL})"),
    "age": (("has_age", "age"), "if(has_age = 1, string(age), 'unknown')"),
    "program": (("carrera_effect",), "carrera"),
    "shift": (("jornada_effect",), "jornada"),
    "stratum": (("estrato_effect",), "estrato"),
    "occupation": (("ocupacion_effect",), "ocupacion"),
    "funding": (("financiamiento_effect",), "financiamiento"),
}

_L2_PENALTY = 1e-4

# Cap the exponent so exp() cannot overflow a double. Only a fit with no finite optimum reaches this limit.
_MAX_LOG_ODDS = 700


def dropout_risks(warehouse: Warehouse, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict start-of-term dropout risk from ``cutoff`` onward, using logistic regression trained on earlier terms."""
    is_training = F.expr(f"began < DATE '{cutoff}'")
    features_df, model = _fit_risk_model(term_openings(warehouse), is_training)
    return features_df.filter(~is_training).select(
        "id_hecho", PERSON_ID_COLUMN, DROPPED_COL, model.probability().alias("risk")
    )


def explain_risk_scores(
    warehouse: Warehouse, reasons: int = 3, term: int | None = None
) -> DataFrame:
    """Return the feature groups with the largest effect on the risk of each student still enrolled in ``term``.

    The model is trained on all earlier terms. ``odds_factor`` is a multiplier on the average student's
    dropout odds; applying the factors of all feature groups gives exactly the student's own odds.
    ``term`` (e.g. 20252) defaults to :func:`infer_current_term` and is included in the output.
    """
    enrolled_df, model = _score_enrolled_students(warehouse, term)
    top_effects_sql = f"slice(sort_array(transform(effects, item -> struct(-abs(item.effect), item))).item, 1, {reasons})"
    return (
        enrolled_df.withColumn("effects", _compute_feature_contributions(model))
        .selectExpr("*", f"posexplode({top_effects_sql}) AS (index, reason)")
        .selectExpr(
            PERSON_ID_COLUMN,
            "term",
            "id_hecho",
            "carrera",
            LEVEL_COL,
            "risk",
            "index + 1 AS position",
            "reason.circumstance",
            "reason.value",
            "exp(reason.effect) AS odds_factor",
        )
    )


def compute_expected_losses(
    warehouse: Warehouse,
    assumptions: LossAssumptions = LossAssumptions(),
    term: int | None = None,
) -> DataFrame:
    """Rank students still enrolled in ``term`` by expected loss: dropout risk times remaining tuition.

    ``cumulative_pct`` is the share of total expected loss covered by outreach to all students up to that rank.
    ``term`` defaults to :func:`infer_current_term` and is included in the output.
    """
    enrolled_df, _ = _score_enrolled_students(warehouse, term)
    exposure = assumptions.loss("tuition", "true").alias("exposure")
    exposure_df = enrolled_df.select(
        PERSON_ID_COLUMN, "term", "carrera", LEVEL_COL, "risk", exposure
    )
    expected_loss_df = exposure_df.withColumn(
        "expected_loss", F.expr("risk * exposure").cast(MONEY_TOTAL_TYPE)
    )
    amounts = {"position": F.lit(1), "covered": F.col("expected_loss")}
    ranked_df = with_running_totals(
        expected_loss_df, [F.desc("expected_loss"), PERSON_ID_COLUMN], amounts
    )
    return ranked_df.select(
        "position",
        *expected_loss_df.columns,
        percent("covered", "final_covered").alias("cumulative_pct"),
    )


def compute_dropout_odds_ratios(warehouse: Warehouse) -> DataFrame:
    """Compute the dropout odds ratio for a one-unit increase in grade, debt flag, level, stratum and age."""
    feature_exprs = {
        "grade": GRADE_COLUMN,
        "in_debt": f"{DEBT_COLUMN} > 0",
        "level": LEVEL_COL,
        "stratum": "estrato",
        "age": "edad",
    }
    observations_df = warehouse.facts(LEVEL_COL, PERSON_ID_COLUMN, "estrato").filter(
        f"{LEVEL_COL} >= 1 AND {GRADE_COLUMN} > 0 AND {DEBT_COLUMN} IS NOT NULL AND edad >= {AgeLimits().youngest}"
        " AND estrato IN ('1', '2', '3', '4', '5', '6')"
    )
    training_df = observations_df.selectExpr(
        DROPPED_COL, *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )
    model = fit_logistic(training_df, DROPPED_COL, list(feature_exprs), discrete=True)
    coefficients = {"intercept": model.intercept, **model.weights}
    odds_ratios = {
        name: F.lit(math.exp(min(value, _MAX_LOG_ODDS)))
        for name, value in coefficients.items()
    }
    return training_df.sparkSession.range(1).select(
        unpivot_columns(odds_ratios, "factor", "odds_ratio"),
        F.expr(f"{model.observations}L AS observations"),
    )


def infer_current_term(enrollments: DataFrame, min_share: float = 0.25) -> int | None:
    """Return the latest ``term`` whose row count is at least ``min_share`` of the largest term's.

    The threshold prevents a few early enrollments or mistyped dates from being treated as a new term.
    """
    term_counts = dict(enrollments.groupBy("term").count().collect())
    return max(
        (
            term
            for term, count in term_counts.items()
            if count >= min_share * max(term_counts.values())
        ),
        default=None,
    )


def _score_enrolled_students(
    warehouse: Warehouse, term: int | None
) -> tuple[DataFrame, LinearModel]:
    """Train on earlier terms and score the ``risk`` of students who neither dropped out nor graduated in ``term``."""
    features_df = term_openings(warehouse).withColumn("term", term_code(HALF_YEAR_COL))
    term = term or infer_current_term(features_df)
    features_df, model = _fit_risk_model(features_df, F.col("term") < term)
    latest_df = first_per_group(
        features_df.filter(F.col("term") == term),
        [PERSON_ID_COLUMN],
        [F.desc(LEVEL_COL)],
    )
    return (
        latest_df.filter(f"NOT {DROPPED_COL} AND NOT graduated").withColumn(
            "risk", model.probability()
        ),
        model,
    )


def _fit_risk_model(
    features_df: DataFrame, is_training: Column
) -> tuple[DataFrame, LinearModel]:
    """Return all rows with target-encoded features added, and the model fitted on the training rows."""
    encoded_df = with_target_encoding(
        features_df,
        features_df.filter(is_training),
        DROPPED_COL,
        [*CATEGORICAL_FEATURES, "last_failed"],
    )
    feature_cols = [name for names, _ in _FEATURE_GROUPS.values() for name in names]
    return encoded_df, fit_logistic(
        encoded_df.filter(is_training), DROPPED_COL, feature_cols, _L2_PENALTY
    )


def _compute_feature_contributions(model: LinearModel) -> Column:
    """Return an array with each feature group's name, the student's value and its contribution to the log-odds."""
    contributions = (
        F.struct(
            F.lit(name).alias("circumstance"),
            F.expr(display_sql).alias("value"),
            model.contribution(feature_cols).alias("effect"),
        )
        for name, (feature_cols, display_sql) in _FEATURE_GROUPS.items()
    )
    return F.array(*contributions)
