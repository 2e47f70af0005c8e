"""Global row numbers and running totals without a single-partition window.

The table is range-partitioned by the sort order. Values are computed within each range and then
offset by the totals of the preceding ranges, which takes only one value per range.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.session import get_shuffle_partitions
from termwise.sources.storage import checkpoint, materialize

RANGE_COLUMN = "_range"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PARTITION_STRIDE = 1 << 33

_SAMPLES_PER_RANGE = 400


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    restart_on: str | None = None,
    keep_sorted: bool = False,
) -> DataFrame:
    """Add consecutive 1-based row numbers as ``output_col``, ordered by ``order_by``, which must have no ties.

    ``restart_on`` names a low-cardinality column; numbering restarts for each of its values.
    With ``keep_sorted``, the result's partitions also preserve the sort order.

    The sorted rows are materialized before they are counted. Spark samples its range boundaries, so
    recomputation could otherwise partition the table differently and change the row numbers.
    """
    group_cols = [restart_on] if restart_on else []
    local_exprs = {
        RANGE_COLUMN: F.spark_partition_id(),
        output_col: F.expr(f"monotonically_increasing_id() % {_PARTITION_STRIDE} + 1"),
    }
    numbered_df = df.orderBy(*group_cols, *order_by).withColumns(local_exprs)
    numbered_df = (
        checkpoint(numbered_df) if keep_sorted else materialize(numbered_df, "numbered")
    )

    segments = (
        numbered_df.groupBy(RANGE_COLUMN, *group_cols)
        .agg(F.min(output_col).alias("start"), F.count("*").alias("size"))
        .collect()
    )
    range_sizes = Counter()
    group_offsets = {}
    offset = 0
    for segment in sorted(
        segments, key=lambda segment: (segment[RANGE_COLUMN], segment.start)
    ):
        if restart_on:
            group_offsets.setdefault(segment[restart_on], offset)
        range_sizes[segment[RANGE_COLUMN]] += segment.size
        offset += segment.size

    row_number = F.col(output_col) + _range_offset(range_sizes, "bigint")
    if group_offsets:
        row_number -= F.create_map(
            *(F.lit(item) for entry in group_offsets.items() for item in entry)
        )[F.col(restart_on)]
    return numbered_df.withColumn(output_col, row_number).drop(RANGE_COLUMN)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add each integer or decimal amount's running total by ``order_by``, and its grand total as ``final_<name>``."""
    ranged_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        ),
        "ranged",
    )
    running_window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    repartitioned_df = ranged_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), RANGE_COLUMN
    )
    local_sums_df = repartitioned_df.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )
    range_totals_df = ranged_df.groupBy(RANGE_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    return add_range_offsets(local_sums_df, range_totals_df)


def with_quantile_ranges(df: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Add ``RANGE_COLUMN``, bucketing a non-null numeric column into at most ``num_ranges`` quantile ranges.

    As in Spark's range partitioning, the boundaries are estimated from a fixed-size sample and
    then applied to every row. Here they are embedded in the plan as literals, so range assignment
    is deterministic across recomputations.
    """
    values_df = df.selectExpr(f"double({column}) AS value")
    sample_df = values_df.sample(
        min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(values_df.count(), 1)), seed=0
    )
    quantiles = ", ".join(f"{index / num_ranges}D" for index in range(num_ranges))
    boundaries = (
        sample_df.selectExpr(
            f"percentile_approx(value, array({quantiles}), {20 * num_ranges})"
        ).first()[0]
        or []
    )[1:]
    if not boundaries:
        return df.withColumn(RANGE_COLUMN, F.lit(0))
    splits = [float("-inf"), *sorted(set(boundaries)), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol="_bucket"
    ).transform(df)
    return bucketed_df.withColumn(RANGE_COLUMN, F.expr("int(_bucket)")).drop("_bucket")


def add_range_offsets(df: DataFrame, range_totals_df: DataFrame) -> DataFrame:
    """Convert counters that restart for each ``RANGE_COLUMN`` value into global counters.

    ``range_totals_df`` has one row per range, with each counter's final value in a column of the same name.
    Each counter's grand total is added as ``final_<name>``.
    """
    range_rows = range_totals_df.collect()
    counter_exprs = {}
    for name, dtype in range_totals_df.drop(RANGE_COLUMN).dtypes:
        range_totals = {row[RANGE_COLUMN]: row[name] or 0 for row in range_rows}
        counter_exprs[name] = (F.col(name) + _range_offset(range_totals, dtype)).cast(
            dtype
        )
        counter_exprs[f"final_{name}"] = F.lit(str(sum(range_totals.values()))).cast(
            dtype
        )
    return df.withColumns(counter_exprs).drop(RANGE_COLUMN)


def _range_offset(range_totals: Mapping[int, int | Decimal], dtype: str) -> Column:
    """Return the sum of all preceding ranges' totals, looked up in a constant array of prefix sums."""
    offsets = accumulate(
        (range_totals.get(index, 0) for index in range(max(range_totals, default=0))),
        initial=0,
    )
    return F.expr(
        f"cast(split('{','.join(map(str, offsets))}', ',') AS array<{dtype}>)[{RANGE_COLUMN}]"
    )
