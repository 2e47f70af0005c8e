"""Analyses of student trajectories across levels, all built on ``Warehouse.histories``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termwise.functions.dates import date_from_key
from termwise.functions.measures import MONEY_TOTAL_TYPE, percent
from termwise.model import (
    DEBT_COLUMN,
    GRADE_COLUMN,
    GRADUATED,
    LOSS_COLUMN,
    PERSON_ID_COLUMN,
)
from termwise.operators.joins import broadcast_if_small
from termwise.records import LEVEL_COL
from termwise.sources.storage import materialize
from termwise.warehouse import (
    DROPOUT_DATE_COL,
    DROPPED_COL,
    HALF_YEAR_COL,
    START_DATE_COL,
    Warehouse,
    student_history_window,
)


def summarize_trajectories(warehouse: Warehouse) -> DataFrame:
    """Return one row per student summarizing levels, programs, dropouts, grades, debt and latest status."""
    status_expr = f"CASE WHEN {DROPPED_COL} THEN 'dropped' WHEN motivo = '{GRADUATED}' THEN 'graduated' ELSE 'open' END"
    return (
        warehouse.histories(optional=["carrera", "motivo"])
        .groupBy(PERSON_ID_COLUMN)
        .agg(
            F.count("*").alias("terms"),
            F.min(LEVEL_COL).alias("first_level"),
            F.max(LEVEL_COL).alias("last_level"),
            F.expr("bigint(size(collect_set(carrera))) AS programs"),
            F.count_if(DROPPED_COL).alias("dropouts"),
            mean_grade().alias("mean_grade"),
            F.max(DEBT_COLUMN).alias("peak_debt"),
            F.expr(f"max_by({status_expr}, {LEVEL_COL}) AS standing"),
        )
    )


def mean_grade() -> Column:
    """Return the mean of a group's positive grades. The sum is exact, so the result is independent of row order."""
    return F.expr(
        f"try_divide(double(sum(if({GRADE_COLUMN} > 0, {GRADE_COLUMN}, NULL))), count_if({GRADE_COLUMN} > 0))"
    )


def compute_change_effects(
    warehouse: Warehouse,
    attributes: Sequence[str] = ("financiamiento", "ocupacion", "estrato"),
) -> DataFrame:
    """Compute the dropout rate for each attribute transition between consecutive terms, including unchanged values."""
    lag_cols = {
        f"from_{name}": F.lag(name).over(student_history_window())
        for name in attributes
    }
    stack_args = ", ".join(f"'{name}', from_{name}, {name}" for name in attributes)
    return (
        warehouse.histories(optional=attributes)
        .withColumns(lag_cols)
        .selectExpr(
            f"stack({len(attributes)}, {stack_args}) AS (attribute, from_label, to_label)",
            DROPPED_COL,
        )
        .filter("from_label IS NOT NULL AND to_label IS NOT NULL")
        .groupBy("attribute", "from_label", "to_label")
        .agg(F.count("*").alias("pairs"), F.count_if(DROPPED_COL).alias("dropouts"))
        .withColumn("dropout_rate", percent("dropouts", "pairs"))
    )


def compute_transfer_flows(warehouse: Warehouse) -> DataFrame:
    """Count transfers between programs, including how many were preceded or followed by a dropout."""
    history_window = student_history_window()
    last_dropout_level = F.max(F.when(F.col(DROPPED_COL), F.col(LEVEL_COL))).over(
        _with_unbounded_frame(history_window)
    )
    transitions = warehouse.histories("carrera").select(
        PERSON_ID_COLUMN,
        F.lag("carrera").over(history_window).alias("from_program"),
        F.col("carrera").alias("to_program"),
        F.lag(DROPPED_COL).over(history_window).alias("after_dropout"),
        (last_dropout_level >= F.col(LEVEL_COL)).alias("dropped_later"),
    )
    flows = (
        transitions.filter("from_program != to_program")
        .groupBy("from_program", "to_program")
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct(PERSON_ID_COLUMN).alias("students"),
            F.count_if("after_dropout").alias("after_dropout"),
            F.count_if("dropped_later").alias("dropped_later"),
        )
    )
    total_outgoing = F.sum("transfers").over(Window.partitionBy("from_program"))
    return flows.withColumn("share_pct", 100.0 * F.col("transfers") / total_outgoing)


def find_reenrollments(warehouse: Warehouse) -> DataFrame:
    """Return each dropout with the student's next enrollment, if any, and the total tuition of their later terms."""
    history_window = student_history_window()

    def sum_following_rows(agg_expr: Column) -> Column:
        return agg_expr.over(_with_unbounded_frame(history_window)) - agg_expr.over(
            history_window
        )

    histories = warehouse.histories().withColumns(
        {
            "return_id_hecho": F.lead("id_hecho").over(history_window),
            "return_key": F.lead(START_DATE_COL).over(history_window),
            "later_terms": sum_following_rows(F.count("*")),
            "later_tuition": sum_following_rows(F.sum("valor")).cast(MONEY_TOTAL_TYPE),
        }
    )
    days_away = F.datediff(
        date_from_key("return_key"), date_from_key(DROPOUT_DATE_COL)
    ).alias("days_away")
    return histories.filter(DROPPED_COL).select(
        "id_hecho",
        PERSON_ID_COLUMN,
        "return_id_hecho",
        days_away,
        F.col(LOSS_COLUMN).alias("loss"),
        "later_terms",
        "later_tuition",
    )


def find_grade_warnings(warehouse: Warehouse, min_grade_drop: float = 1.0) -> DataFrame:
    """Find enrollments whose grade is in the bottom decile of the class or fell by at least ``min_grade_drop``.

    A class is a combination of program, level and term. Classes can be very large, so ranks are computed
    from each class's grade histogram, which has a few dozen rows, instead of by sorting its enrollments.
    """
    class_keys = ("carrera", LEVEL_COL, HALF_YEAR_COL)
    grades = warehouse.histories("carrera", HALF_YEAR_COL).filter(f"{GRADE_COLUMN} > 0")
    grades = materialize(
        grades.selectExpr(
            "id_hecho", PERSON_ID_COLUMN, *class_keys, f"{GRADE_COLUMN} AS grade"
        ),
        "grades",
    )

    class_window = Window.partitionBy(*class_keys).orderBy("grade")
    rank_cols = {
        "class_size": F.sum("count").over(_with_unbounded_frame(class_window)),
        "at_or_below": F.sum("count").over(class_window),
    }
    histogram = materialize(
        grades.groupBy(*class_keys, "grade").count().withColumns(rank_cols),
        "grade-histogram",
    )
    grades_with_previous = grades.withColumn(
        "previous_grade", F.lag("grade").over(student_history_window())
    )
    flagged = grades_with_previous.join(
        broadcast_if_small(histogram), [*class_keys, "grade"]
    ).selectExpr(
        "id_hecho",
        PERSON_ID_COLUMN,
        "grade",
        "previous_grade",
        "class_size",
        "at_or_below",
        "10 * at_or_below <= class_size AS bottom_tenth",
        f"coalesce(previous_grade - grade >= {min_grade_drop}, false) AS sharp_fall",
    )
    return flagged.filter("bottom_tenth OR sharp_fall")


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Extend the frame to the whole partition, keeping the ordering so that it shares a sort with cumulative windows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
