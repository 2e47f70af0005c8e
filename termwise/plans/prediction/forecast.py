"""Top-down forecast of next year's enrollments per program.

Per-program counts are too noisy to estimate seasonality or trend, so the college-wide total is
forecast first and then allocated to the programs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.dates import term_code
from termwise.sources.storage import materialize
from termwise.warehouse import HALF_YEAR_COL, Warehouse


def compute_enrollment_forecast(
    warehouse: Warehouse, damping: float = 0.7, decay: float = 0.3
) -> DataFrame:
    """Forecast the next two terms and backtest the last two using only the terms before them.

    The college-wide forecast is the total for the same term a year earlier, plus ``damping`` times
    the latest year-on-year change. A program's share is an exponentially weighted moving average in
    which each term has ``decay`` times the weight of the following one.
    """
    counts = materialize(
        warehouse.facts(HALF_YEAR_COL, "carrera")
        .groupBy("carrera", HALF_YEAR_COL)
        .count(),
        "term-counts",
    )
    latest_half_year = counts.agg(F.max(HALF_YEAR_COL)).first()[0] or 0
    backtest = _forecast_next_year(
        counts, latest_half_year - 2, damping, decay
    ).withColumn("kind", F.lit("backtest"))
    future = _forecast_next_year(counts, latest_half_year, damping, decay).withColumns(
        {"kind": F.lit("future"), "actual": F.lit(None)}
    )
    term = term_code(HALF_YEAR_COL).alias("term")
    return backtest.unionByName(future).select(
        "carrera", term, "kind", "actual", "forecast"
    )


def _forecast_next_year(
    counts: DataFrame, origin: int, damping: float, decay: float
) -> DataFrame:
    """Return each program's forecast and actual count for the two terms after ``origin``."""

    def build_count_sql(half_year: int) -> str:
        return f"sum(if({HALF_YEAR_COL} = {half_year}, count, 0))"

    weight_sql = f"sum(if({HALF_YEAR_COL} <= {origin}, count * pow({decay}, {origin} - {HALF_YEAR_COL}), 0)) AS weight"
    trend_sql = (
        f"{damping}D * ({build_count_sql(origin)} - {build_count_sql(origin - 2)})"
    )
    totals_sql = f"array({build_count_sql(origin - 1)} + {trend_sql}, {build_count_sql(origin)} + {trend_sql}) AS totals"
    actuals_sql = f"array({build_count_sql(origin + 1)}, {build_count_sql(origin + 2)}) AS actuals"
    return (
        counts.groupBy("carrera")
        .agg(F.expr(weight_sql), F.expr(actuals_sql))
        .withColumn(
            "college", counts.selectExpr(f"struct({weight_sql}, {totals_sql})").scalar()
        )
        .selectExpr("*", "posexplode(actuals) AS (step, actual)")
        .selectExpr(
            "carrera",
            f"{origin + 1} + step AS {HALF_YEAR_COL}",
            "actual",
            "greatest(college.totals[step] * try_divide(weight, college.weight), 0D) AS forecast",
        )
    )
