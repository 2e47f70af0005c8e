"""Evaluate the calibration and discrimination of dropout risk scores, overall and by student group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.dates import term_code
from termwise.model import PERSON_ID_COLUMN
from termwise.operators.frames import unpivot_columns
from termwise.warehouse import DROPPED_COL, HALF_YEAR_COL, Warehouse

RISK_BINS = 10_000


def evaluate_risk_predictions(
    warehouse: Warehouse,
    predictions_df: DataFrame,
    attributes: Sequence[str] = ("genero", "estrato", "jornada"),
    steps: int = RISK_BINS,
) -> DataFrame:
    """Evaluate ``predictions_df`` (id_hecho, risk) against actual outcomes: overall, by term and by attribute value.

    For a calibrated model, ``mean_risk`` matches ``dropout_share``. ``auc`` is the probability that a
    dropout scored higher than a retained student; it is computed from a histogram to avoid sorting each group.
    The histogram has ``steps`` equal-width bins from 0 to 1, and scores in the same bin count as ties.
    """
    breakdowns = {"all": F.lit("all"), "term": term_code(HALF_YEAR_COL).cast("string")}
    breakdowns |= {name: F.col(name) for name in attributes}
    histogram_df = (
        warehouse.facts(HALF_YEAR_COL, PERSON_ID_COLUMN, optional=attributes)
        .join(predictions_df.select("id_hecho", "risk"), "id_hecho")
        .select(unpivot_columns(breakdowns, "breakdown", "label"), DROPPED_COL, "risk")
        .groupBy("breakdown", "label", F.expr(f"floor(risk * {steps}) AS step"))
        .agg(
            F.expr(f"count_if({DROPPED_COL}) AS dropouts"),
            F.expr(f"count_if(NOT {DROPPED_COL}) AS stayers"),
            F.expr("sum(risk) AS risks"),
            F.expr(f"sum(pow(risk - int({DROPPED_COL}), 2)) AS errors"),
        )
        .withColumn(
            "outranked",
            F.sum("stayers").over(
                Window.partitionBy("breakdown", "label").orderBy("step")
            ),
        )
    )
    return histogram_df.groupBy("breakdown", "label").agg(
        F.expr("sum(dropouts + stayers) AS enrollments"),
        F.expr("sum(dropouts) / sum(dropouts + stayers) AS dropout_share"),
        F.expr("sum(risks) / sum(dropouts + stayers) AS mean_risk"),
        F.expr("sum(errors) / sum(dropouts + stayers) AS brier_score"),
        F.expr(
            "try_divide(sum(dropouts * (outranked - stayers / 2)), double(sum(dropouts)) * sum(stayers)) AS auc"
        ),
    )
