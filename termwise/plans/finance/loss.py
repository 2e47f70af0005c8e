"""Concentration of projected loss across students, and observed versus assumed tuition growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.measures import sum_money, percent
from termwise.model import LOSS_COLUMN, PERSON_ID_COLUMN
from termwise.operators.numbering import with_running_totals
from termwise.plans.modeling.money import LossAssumptions
from termwise.records import LEVEL_COL
from termwise.warehouse import DROPPED_COL, Warehouse, student_history_window


def rank_students_by_loss(warehouse: Warehouse) -> DataFrame:
    """Rank all students with a loss in descending order, with the cumulative loss and its percentage of the total."""
    losses = (
        warehouse.facts(PERSON_ID_COLUMN)
        .filter(DROPPED_COL)
        .groupBy(PERSON_ID_COLUMN)
        .agg(sum_money(LOSS_COLUMN).alias("loss"))
    )
    amounts = {"position": F.lit(1), "cumulative_loss": F.col("loss")}
    ranked = with_running_totals(
        losses.filter("loss > 0"), [F.desc("loss"), PERSON_ID_COLUMN], amounts
    )
    cumulative_pct = percent("cumulative_loss", "final_cumulative_loss").alias(
        "cumulative_pct"
    )
    return ranked.select(
        PERSON_ID_COLUMN, "position", "loss", "cumulative_loss", cumulative_pct
    )


def compute_tuition_growth(
    warehouse: Warehouse, assumptions: LossAssumptions = LossAssumptions()
) -> DataFrame:
    """Return per-program quartiles of the growth in a student's tuition between consecutive levels.

    The loss projection assumes a fixed growth rate, and ``above_assumed_pct`` is the percentage of level
    transitions that exceed it. Quartiles are robust to mistyped tuitions. They are exact at a resolution
    of 0.1% and are computed from a histogram, which avoids sorting all of a program's rows in one task.
    """
    previous = F.lag(F.struct(LEVEL_COL, "carrera", "valor")).over(
        student_history_window()
    )
    growth_rates = (
        warehouse.histories("carrera")
        .withColumn("previous", previous)
        .filter(
            f"previous.{LEVEL_COL} = {LEVEL_COL} - 1 AND previous.carrera = carrera AND least(previous.valor, valor) > 0"
        )
        .selectExpr(
            "carrera",
            "((2000 * valor + previous.valor) div (2 * previous.valor) - 1000) / 10 AS growth",
        )
    )
    program_window = Window.partitionBy("carrera")
    count_columns = {
        "reached": F.sum("count").over(program_window.orderBy("growth")),
        "steps": F.sum("count").over(program_window),
    }
    histogram = (
        growth_rates.groupBy("carrera", "growth").count().withColumns(count_columns)
    )
    quartiles = [
        F.expr(f"min(if(4 * reached >= {quartile} * steps, growth, NULL)) AS {name}")
        for quartile, name in enumerate(
            ("lower_quartile_pct", "median_pct", "upper_quartile_pct"), 1
        )
    ]
    above_assumed_pct = percent(
        f"sum(if(growth > {assumptions.growth_pct}, count, 0))", "sum(count)"
    )
    return histogram.groupBy("carrera", "steps").agg(
        *quartiles, above_assumed_pct.alias("above_assumed_pct")
    )
