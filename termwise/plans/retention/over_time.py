"""Time series analyses of enrollment and dropout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.dates import date_from_key, term_code
from termwise.functions.measures import percent
from termwise.model import DEBT_COLUMN, GRADUATED, PERSON_ID_COLUMN
from termwise.operators.dedup import first_per_group
from termwise.sources.storage import materialize
from termwise.warehouse import (
    DROPOUT_DATE_COL,
    DROPPED_COL,
    END,
    HALF_YEAR_COL,
    START_DATE_COL,
    Warehouse,
)


def compute_retention_by_cohort(warehouse: Warehouse) -> DataFrame:
    """Compute enrolled students, dropouts and retention for each entry cohort by half-years since entry."""
    student_terms = (
        warehouse.facts(HALF_YEAR_COL, PERSON_ID_COLUMN)
        .groupBy(PERSON_ID_COLUMN, HALF_YEAR_COL)
        .agg(F.max(DROPPED_COL).alias(DROPPED_COL))
    )
    counts = (
        student_terms.withColumn(
            "entry", F.min(HALF_YEAR_COL).over(Window.partitionBy(PERSON_ID_COLUMN))
        )
        .groupBy("entry", F.expr(f"{HALF_YEAR_COL} - entry AS terms_since"))
        .agg(F.count("*").alias("enrolled"), F.count_if(DROPPED_COL).alias("dropouts"))
        .withColumn(
            "cohort_size",
            F.first("enrolled").over(
                Window.partitionBy("entry").orderBy("terms_since")
            ),
        )
    )
    cohort = term_code("entry").alias("cohort")
    retention = percent("enrolled", "cohort_size").alias("retention_pct")
    return counts.select(
        cohort, "terms_since", "cohort_size", "enrolled", "dropouts", retention
    )


def compute_dropout_rate_by_term(
    warehouse: Warehouse, rolling_terms: int = 4
) -> DataFrame:
    """Compute each program's dropout rate per term, with the prior-year rate and a rolling rate over ``rolling_terms``."""
    counts = (
        warehouse.facts(HALF_YEAR_COL, PERSON_ID_COLUMN, "carrera")
        .groupBy("carrera", HALF_YEAR_COL, PERSON_ID_COLUMN)
        .agg(F.max(DROPPED_COL).alias(DROPPED_COL))
        .groupBy("carrera", HALF_YEAR_COL)
        .agg(F.count("*").alias("students"), F.count_if(DROPPED_COL).alias("dropouts"))
        .withColumn("rate", percent("dropouts", "students"))
    )
    # Use range frames rather than row frames so that a term with no facts leaves a gap.
    program_window = Window.partitionBy("carrera").orderBy(HALF_YEAR_COL)
    rolling_window = program_window.rangeBetween(1 - rolling_terms, 0)
    return counts.select(
        "carrera",
        term_code(HALF_YEAR_COL).alias("term"),
        "students",
        "dropouts",
        "rate",
        F.max("rate")
        .over(program_window.rangeBetween(-2, -2))
        .alias("rate_year_before"),
        (
            100.0
            * F.sum("dropouts").over(rolling_window)
            / F.sum("students").over(rolling_window)
        ).alias("rolling_rate"),
    )


def count_dropouts_by_week(warehouse: Warehouse) -> DataFrame:
    """Count dropouts by reason and week of term, with a cumulative percentage.

    Week 0 covers any date before the term starts.
    """
    days_since_start = F.datediff(
        date_from_key(DROPOUT_DATE_COL), date_from_key(START_DATE_COL)
    )
    weekly_counts = (
        warehouse.facts("motivo")
        .filter(DROPPED_COL)
        .withColumn("days", days_since_start)
        .groupBy("motivo", F.expr("int(if(days < 0, 0, days div 7 + 1)) AS week"))
        .agg(F.count("days").alias("dropouts"))
        .filter("dropouts > 0")
    )
    reason_window = Window.partitionBy("motivo")
    running_total = F.sum("dropouts").over(reason_window.orderBy("week"))
    return weekly_counts.withColumn(
        "cumulative_pct", 100.0 * running_total / F.sum("dropouts").over(reason_window)
    )


def count_active_students_by_day(warehouse: Warehouse) -> DataFrame:
    """Count distinct active students per program and day. A student is active until their term ends or they drop out.

    To avoid exploding facts into daily rows, each enrollment interval emits +1 on its first day and
    -1 on the day after its last. A running sum of these deltas gives the count.
    """
    facts = warehouse.facts(PERSON_ID_COLUMN, "carrera").withColumns(
        {"began": date_from_key(START_DATE_COL), "ended": date_from_key(END)}
    )
    last_day = F.when(
        F.isnotnull("ended"), F.least("ended", date_from_key(DROPOUT_DATE_COL))
    )
    # Keep one interval per student, program and start date, so the window partitions below stay small despite skew.
    intervals = (
        facts.groupBy(PERSON_ID_COLUMN, "carrera", "began")
        .agg(F.max(last_day).alias("last"))
        .filter("last >= began")
    )

    preceding_window = (
        Window.partitionBy(PERSON_ID_COLUMN, "carrera")
        .orderBy("began")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_intervals = intervals.withColumn(
        "first",
        F.greatest("began", F.date_add(F.max("last").over(preceding_window), 1)),
    )
    deltas = (
        disjoint_intervals.filter("first <= last")
        .selectExpr(
            "carrera", "stack(2, first, 1, date_add(last, 1), -1) AS (day, change)"
        )
        .groupBy("carrera", "day")
        .agg(F.sum("change").alias("change"))
    )
    program_window = Window.partitionBy("carrera").orderBy("day")
    running_counts = deltas.withColumns(
        {
            "students": F.sum("change").over(program_window),
            "next": F.lead("day").over(program_window),
        }
    )
    return running_counts.filter("students > 0").selectExpr(
        "carrera", "explode(sequence(day, next - 1)) AS fecha", "students"
    )


def find_inactive_students(
    warehouse: Warehouse, min_terms_absent: int = 2
) -> DataFrame:
    """Find students absent for at least ``min_terms_absent`` terms whose latest fact is not a dropout or graduation.

    Absence is measured relative to the latest term in the data.
    """
    latest_facts = first_per_group(
        warehouse.facts(HALF_YEAR_COL, PERSON_ID_COLUMN),
        [PERSON_ID_COLUMN],
        [F.desc(HALF_YEAR_COL), F.desc("id_hecho")],
    )
    latest_facts = materialize(
        latest_facts.select(
            PERSON_ID_COLUMN,
            HALF_YEAR_COL,
            "id_carrera",
            "id_motivo",
            DROPPED_COL,
            DEBT_COLUMN,
        ),
        "last-facts",
    )
    return (
        warehouse.with_attributes(latest_facts, optional=["carrera", "motivo"])
        .withColumn(
            "terms_absent",
            latest_facts.agg(F.max(HALF_YEAR_COL)).scalar() - F.col(HALF_YEAR_COL),
        )
        .filter(
            f"terms_absent >= {min_terms_absent} AND NOT {DROPPED_COL} AND NOT motivo <=> '{GRADUATED}'"
        )
        .select(
            PERSON_ID_COLUMN,
            term_code(HALF_YEAR_COL).alias("last_term"),
            "terms_absent",
            "carrera",
            DEBT_COLUMN,
        )
    )
