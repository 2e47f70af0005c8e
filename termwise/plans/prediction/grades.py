"""Term grade prediction for continuing students."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.operators.regression import fit_linear
from termwise.plans.prediction.features import (
    DEFAULT_CUTOFF,
    MAX_GRADE,
    term_openings,
    with_target_encoding,
)
from termwise.records import LEVEL_COL
from termwise.warehouse import Warehouse

_CATEGORICAL_FEATURES = ("carrera", "jornada", "last_failed")
_L2_PENALTY = 1e-6


def expected_grades(warehouse: Warehouse, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict grades for graded terms from ``cutoff`` onwards, using a linear model trained on earlier terms.

    A mean over many prior grades is more reliable than a single grade, so the features also include
    the mean weighted by ``evidence``, which increases with the number of graded terms.
    """
    evidence_sql = "graded_terms / (graded_terms + 1)"
    derived_columns = {
        "evidence": F.expr(evidence_sql),
        "weighted_mean": F.expr(f"mean_grade * {evidence_sql}"),
        "target": F.expr(f"least(grade, {MAX_GRADE})"),
    }
    features_df = (
        term_openings(warehouse)
        .filter("grade IS NOT NULL AND graded_terms > 0")
        .withColumns(derived_columns)
    )
    is_train = F.expr(f"began < DATE '{cutoff}'")
    features_df = with_target_encoding(
        features_df, features_df.filter(is_train), "target", _CATEGORICAL_FEATURES
    )

    feature_cols = [
        "mean_grade",
        "last_grade",
        "evidence",
        "weighted_mean",
        LEVEL_COL,
        *(f"{name}_effect" for name in _CATEGORICAL_FEATURES),
    ]
    model = fit_linear(
        features_df.filter(is_train), "target", feature_cols, _L2_PENALTY
    )
    clipped_prediction = F.greatest(F.least(model.score(), F.lit(MAX_GRADE)), F.lit(0))
    return features_df.filter(~is_train).select(
        "id_hecho", "grade", clipped_prediction.alias("predicted_grade")
    )
