"""Enrollment features that are available at the start of the term."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.dates import date_from_key
from termwise.model import DEBT_COLUMN, GRADE_COLUMN, GRADUATED, PERSON_ID_COLUMN
from termwise.operators.frames import unpivot_columns
from termwise.operators.joins import broadcast_if_small
from termwise.records import LEVEL_COL, UNKNOWN_TEXT
from termwise.sources.storage import materialize
from termwise.warehouse import (
    DROPPED_COL,
    HALF_YEAR_COL,
    START_DATE_COL,
    Warehouse,
    student_history_window,
)

# Train/test split date: models are trained on terms that began before it and evaluated on the rest.
DEFAULT_CUTOFF = date(2023, 1, 1)

MAX_GRADE = 5

# Gender and city are deliberately excluded: advisers should not act on them.
CATEGORICAL_FEATURES = ("carrera", "jornada", "estrato", "ocupacion", "financiamiento")


def term_openings(warehouse: Warehouse) -> DataFrame:
    """Build and materialize the feature table, with one row per history fact that has a known start date.

    The outcome columns are ``dropped``, ``graduated`` and ``grade``. All other columns come from
    earlier levels or are fixed at the start of the term. Missing numeric values are imputed with 0
    and paired with a 0/1 indicator column.
    """
    history_window = student_history_window()
    prior_terms_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    # Cap grades above the scale: they are data entry errors and would dominate the fit.
    capped_grade = F.expr(f"if(grade > {MAX_GRADE}, {MAX_GRADE}, grade)")
    history_features = {
        "graded_terms": F.count("grade").over(prior_terms_window),
        "mean_grade": F.avg(capped_grade).over(prior_terms_window),
        "last_grade": F.last(capped_grade, ignorenulls=True).over(prior_terms_window),
        "last_failed": F.lag("cantidad_materias_perdidas").over(history_window),
        "last_debt": F.lag(DEBT_COLUMN).over(history_window),
        "dropouts": F.count_if(DROPPED_COL).over(prior_terms_window),
    }
    facts = warehouse.histories(
        optional=[*CATEGORICAL_FEATURES, "motivo", HALF_YEAR_COL]
    )
    facts = facts.withColumns(
        {
            "grade": F.expr(f"if({GRADE_COLUMN} > 0, {GRADE_COLUMN}, NULL)"),
            "began": date_from_key(START_DATE_COL),
        }
    )
    features_df = (
        facts.withColumns(history_features)
        .filter("began IS NOT NULL")
        .selectExpr(
            "id_hecho",
            PERSON_ID_COLUMN,
            "began",
            HALF_YEAR_COL,
            LEVEL_COL,
            "double(valor) AS tuition",
            DROPPED_COL,
            f"motivo <=> '{GRADUATED}' AS graduated",
            "grade",
            *(
                f"coalesce({name}, '{UNKNOWN_TEXT}') AS {name}"
                for name in (*CATEGORICAL_FEATURES, "last_failed")
            ),
            "int(graded_terms > 0) AS has_grades",
            "graded_terms",
            "double(coalesce(mean_grade, 0)) AS mean_grade",
            "double(coalesce(last_grade, 0)) AS last_grade",
            "int(coalesce(last_debt > 0, false)) AS in_debt",
            "int(dropouts > 0) AS dropped_before",
            "int(coalesce(edad > 0, false)) AS has_age",
            "greatest(edad, 0) AS age",
        )
    )
    return materialize(features_df, "term-openings")


def with_target_encoding(
    df: DataFrame,
    train_df: DataFrame,
    target_col: str,
    categorical_cols: Sequence[str],
    smoothing: int = 100,
) -> DataFrame:
    """Add ``<name>_effect`` columns: the category's mean ``target_col`` in ``train_df`` minus the global mean.

    Categories with far fewer than ``smoothing`` rows are shrunk towards 0, and unseen categories
    encode as 0. A model then needs only one coefficient per feature, regardless of its cardinality.
    """
    attribute_window = Window.partitionBy("attribute")
    global_mean = F.sum("total").over(attribute_window) / F.sum("rows").over(
        attribute_window
    )
    encodings = (
        train_df.select(
            unpivot_columns(
                {name: F.col(name) for name in categorical_cols}, "attribute", "label"
            ),
            target_col,
        )
        .groupBy("attribute", "label")
        .agg(F.count("*").alias("rows"), F.expr(f"sum(double({target_col})) AS total"))
        .withColumn(
            "effect",
            (F.col("total") - global_mean * F.col("rows"))
            / (F.col("rows") + smoothing),
        )
    )
    encodings = broadcast_if_small(materialize(encodings, "label-effects"))
    for name in categorical_cols:
        column_encoding = encodings.filter(f"attribute = '{name}'").selectExpr(
            f"label AS {name}", f"effect AS {name}_effect"
        )
        df = df.join(column_encoding, name, "left")
    return df.fillna(0.0, [f"{name}_effect" for name in categorical_cols])
