"""Sketch-based estimates of distinct student counts, quantiles and frequent values."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.dates import term_code
from termwise.model import DEBT_COLUMN, GRADE_COLUMN, LOSS_COLUMN, PERSON_ID_COLUMN
from termwise.operators.frames import unpivot_columns
from termwise.records import LEVEL_COL, STUDENT_COL
from termwise.warehouse import DROPPED_COL, HALF_YEAR_COL, Warehouse

IDENTIFYING_FIELDS = (
    STUDENT_COL,
    "nombre_alumno",
    "telefono",
    "direccion",
    "fecha_nacimiento",
)
MEASURES = {
    "tuition": "valor",
    "grade": GRADE_COLUMN,
    "debt": DEBT_COLUMN,
    "loss": LOSS_COLUMN,
}

_SKETCHES = ("students", "dropouts")

# Number of scan tasks whose sketches are combined in each partial merge, before the final merge per field.
_TASKS_PER_MERGE = 512


def student_summaries(warehouse: Warehouse, precision_bits: int = 14) -> DataFrame:
    """Return the fact count and HyperLogLog sketches of students and dropouts per program and term.

    At the default precision a sketch takes at most 16 KiB and has a standard error of 0.8%.
    """
    facts = warehouse.facts(HALF_YEAR_COL, PERSON_ID_COLUMN, "carrera").withColumn(
        "student", F.xxhash64(PERSON_ID_COLUMN)
    )
    return facts.groupBy("carrera", term_code(HALF_YEAR_COL).alias("term")).agg(
        F.count("*").alias("facts"),
        F.hll_sketch_agg("student", precision_bits).alias("students"),
        F.hll_sketch_agg(
            F.expr(f"if({DROPPED_COL}, student, NULL)"), precision_bits
        ).alias("dropouts"),
    )


def roll_up_summaries(summaries: DataFrame, *group_cols: str) -> DataFrame:
    """Estimate distinct counts for any grouping or subset of :func:`student_summaries`, without rereading the facts."""
    merged = summaries.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(facts), 0) AS facts"),
        *(F.hll_union_agg(name).alias(name) for name in _SKETCHES),
    )
    # A sketch's estimate depends on input order until it has been unioned with another full sketch.
    # Unioning it with itself makes the estimate depend only on the set of students.
    estimates = (
        F.hll_sketch_estimate(F.hll_union(name, name)).alias(f"est_{name}")
        for name in _SKETCHES
    )
    return merged.select(*group_cols, "facts", *estimates)


def estimate_quantiles(
    warehouse: Warehouse,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each measure per program. Zeros mean none or unknown and are excluded."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize_measure(name: str, source_col: str) -> Column:
        value = F.expr(f"if({source_col} > 0, double({source_col}), NULL)")
        estimates = F.percentile_approx(value, probabilities, round(1 / rank_error))
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("observations"),
            estimates.alias("estimate"),
        )

    return (
        warehouse.facts("carrera", LEVEL_COL)
        .groupBy("carrera")
        .agg(F.array(*starmap(summarize_measure, MEASURES.items())).alias("measures"))
        .select(
            "carrera",
            F.inline("measures"),
            F.lit(list(percentiles)).alias("percentile"),
        )
        .filter("observations > 0")
        .selectExpr(
            "carrera",
            "measure",
            "observations",
            "inline(arrays_zip(percentile, estimate))",
        )
        .select("carrera", "measure", "percentile", "observations", "estimate")
    )


def find_frequent_values(
    raw: DataFrame,
    fields: Sequence[str] = IDENTIFYING_FIELDS,
    min_support: float = 0.001,
) -> DataFrame:
    """Return the values that make up at least ``min_support`` of a field's non-null values.

    Values below half of ``min_support`` are never returned. A frequent-items sketch tracking n items
    overcounts by at most 3.5 / n of the total. The sketch is sized so that this error is a quarter
    of ``min_support``, and the cutoff is set at three quarters of ``min_support``.
    """
    max_items_tracked = round(14 / min_support)
    top_k = round(2 / min_support)
    field_values = raw.select(
        F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE} AS merge"),
        unpivot_columns(
            {name: F.col(name).cast("string") for name in fields}, "field", "value"
        ),
    )
    sketches = (
        field_values.filter("value IS NOT NULL")
        .groupBy("field", "merge")
        .agg(
            F.expr("count(*) AS cells"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        )
        .groupBy("field")
        .agg(
            F.expr("sum(cells) AS non_null_cells"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
    )
    top_values = sketches.selectExpr(
        "field", f"inline(approx_top_k_estimate(sketch, {top_k}))", "non_null_cells"
    )
    top_values = top_values.toDF("field", "value", "est_count", "non_null_cells")
    return top_values.filter(
        F.col("est_count") >= 0.75 * min_support * F.col("non_null_cells")
    )
