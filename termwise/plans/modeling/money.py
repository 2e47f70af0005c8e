"""Financial measures per enrollment: running debt and projected tuition loss from dropout."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termwise.functions.measures import future_tuition, percent, round_cents
from termwise.model import DEBT_COLUMN, LOSS_COLUMN
from termwise.records import LEVEL_COL, NO_DATE, ROW_COL, STUDENT_COL

_IS_DROPOUT = f"fecha_desercion != DATE '{NO_DATE}'"


@dataclass(frozen=True)
class LossAssumptions:
    """Assumptions for projecting tuition loss: program length in terms and tuition growth per term."""

    program_terms: int = 10
    growth_pct: float = 5

    def remaining_terms(self, dropout_condition: str) -> str:
        """SQL for the terms that a row forgoes if condition ``dropped`` holds. An unknown level counts as -1."""
        return f"if({dropout_condition} AND {LEVEL_COL} < {self.program_terms}, {self.program_terms}L - {LEVEL_COL}, 0)"

    def loss(self, tuition_col: str, dropout_condition: str) -> Column:
        """Return the projected tuition for the remaining terms, rounded to cents."""
        return round_cents(
            future_tuition(
                tuition_col,
                self.remaining_terms(dropout_condition),
                self.growth_pct / 100,
            )
        )


def with_projected_loss(
    enrollments: DataFrame, assumptions: LossAssumptions = LossAssumptions()
) -> DataFrame:
    """Add each dropout's ``remaining_terms`` and the projected tuition loss for those terms.

    Loss is computed for every row with a dropout date, so a student can be counted twice. It excludes debt.
    """
    remaining_terms = F.expr(
        f"try_cast({assumptions.remaining_terms(_IS_DROPOUT)} AS int)"
    )
    loss = assumptions.loss("valor_semestre", _IS_DROPOUT)
    return enrollments.withColumns(
        {"remaining_terms": remaining_terms, LOSS_COLUMN: loss}
    )


def with_running_debt(
    enrollments: DataFrame, student: Sequence[str] = (STUDENT_COL,)
) -> DataFrame:
    """Add ``in_arrears`` and the student's debt after each standardized enrollment, rounded to cents.

    ``student`` may include a column that the rows are already partitioned by, to avoid a shuffle.
    """
    flagged_df = enrollments.withColumn("in_arrears", F.expr("mora IN ('true', '1')"))
    return (
        with_debt_balance(flagged_df, student, [LEVEL_COL, ROW_COL])
        .withColumn(DEBT_COLUMN, round_cents(F.col(DEBT_COLUMN)))
        .drop("unpaid_terms")
    )


def with_debt_balance(
    terms_df: DataFrame, student: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the unrounded debt balance and the number of ``unpaid_terms`` it covers.

    A term ``in_arrears`` adds its tuition to the balance, and a paid term resets it. This is a gaps-and-islands
    pattern: a running count of paid terms identifies each island, and the running sum within it is the debt.
    """

    def cumulative_window(*keys: str) -> WindowSpec:
        return (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    arrears_window = cumulative_window(*student, "_payments")
    balance_columns = {
        DEBT_COLUMN: F.expr("sum(if(in_arrears, valor_semestre, 0D))").over(
            arrears_window
        ),
        "unpaid_terms": F.expr("count_if(in_arrears)").over(arrears_window),
    }
    payment_count = F.expr("count_if(NOT in_arrears)").over(cumulative_window(*student))
    return (
        terms_df.withColumn("_payments", payment_count)
        .withColumns(balance_columns)
        .drop("_payments")
    )


def compute_loss_by_scenario(
    enrollments: DataFrame,
    growth_rates_pct: Sequence[int] = (0, 3, 5, 8),
    program_lengths: Sequence[int] = (8, 10, 12),
) -> DataFrame:
    """Compute each program's unrounded projected loss for every combination of tuition growth and program length.

    Loss is linear in tuition, so tuition is pre-aggregated by program and level before applying the scenarios.
    """
    totals_df = (
        enrollments.filter(_IS_DROPOUT)
        .groupBy("carrera", LEVEL_COL)
        .agg(
            F.sum("valor_semestre").alias("tuition"),
            F.expr("count_if(valor_semestre > 0) AS priced"),
        )
        .withColumn("program_terms", F.explode(F.lit(list(program_lengths))))
        .withColumn("remaining", F.expr(f"bigint(program_terms) - {LEVEL_COL}"))
    )
    loss_by_growth = {
        pct: future_tuition("tuition", "remaining", pct / 100)
        for pct in growth_rates_pct
    }
    scenarios = [
        F.struct(F.lit(pct).alias("growth_pct"), loss.alias("loss"))
        for pct, loss in loss_by_growth.items()
    ]
    return (
        totals_df.select("*", F.inline(F.array(*scenarios)))
        .groupBy("carrera", "growth_pct", "program_terms")
        .agg(
            F.expr("sum(if(remaining >= 1, priced, 0)) AS charged_rows"),
            F.sum("loss").alias("loss"),
        )
    )


def compute_program_kpis(
    enrollments: DataFrame, assumptions: LossAssumptions = LossAssumptions()
) -> DataFrame:
    """Compute dropout rate, projected loss and outstanding debt per program, without building a warehouse."""
    return aggregate_program_totals(student_totals(enrollments, assumptions))


def student_totals(
    enrollments: DataFrame, assumptions: LossAssumptions = LossAssumptions()
) -> DataFrame:
    """Aggregate enrollment count, dropout flag, loss and outstanding debt by student and program.

    A student's outstanding debt is their final balance and is attributed to their last program.
    """
    is_last = (
        F.lead(ROW_COL)
        .over(Window.partitionBy(STUDENT_COL).orderBy(LEVEL_COL, ROW_COL))
        .isNull()
    )
    measures_df = with_projected_loss(
        with_running_debt(enrollments.withColumn("is_last", is_last)), assumptions
    )
    return measures_df.groupBy(STUDENT_COL, "carrera").agg(
        F.expr("count(*) AS enrollments"),
        F.expr(f"max({_IS_DROPOUT}) AS dropped"),
        F.expr(f"sum({LOSS_COLUMN}) AS loss"),
        F.expr(f"sum(if(is_last, {DEBT_COLUMN}, 0D)) AS debt"),
    )


def aggregate_program_totals(student_totals_df: DataFrame) -> DataFrame:
    """Roll up the output of :func:`student_totals` into KPIs per program."""
    program_totals_df = student_totals_df.groupBy("carrera").agg(
        F.expr("sum(enrollments) AS enrollments"),
        F.expr("count(*) AS students"),
        F.expr("count_if(dropped) AS dropouts"),
        F.expr("sum(loss) AS loss"),
        F.expr("sum(debt) AS outstanding_debt"),
    )
    dropout_rate = percent("dropouts", "students").alias("dropout_rate")
    return program_totals_df.select(
        "carrera",
        "enrollments",
        "students",
        "dropouts",
        dropout_rate,
        "loss",
        "outstanding_debt",
    )
