"""Skew handling for per-key operations.

Aggregations tolerate skew through map-side partial aggregation, and adaptive query execution
splits skewed partitions in a join of two shuffled inputs. Neither helps with windows or joins
against an aggregate. For those, hot keys are detected first and their rows are processed separately.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.operators.joins import join_null_safe

HOT_KEY_SETTING = "spark.termwise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Any key outside the top MAX_HOT_KEYS holds at most about 1 / MAX_HOT_KEYS of the rows and is
# treated as non-hot, which gives the same result.
MAX_HOT_KEYS = 5_000

# Expected number of sampled rows for a key exactly at the threshold.
_HOT_KEY_SAMPLE_HITS = 100


def find_hot_keys(rows: DataFrame, key: str) -> Column | None:
    """Return a non-null predicate matching the hot values of ``key``, or ``None`` if there are none.

    Null is treated as a key value. Detection reads only the key column and counts a small sample. A
    key near the threshold may be classified either way, which affects the plan but not the result.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    sample_threshold = min(threshold, _HOT_KEY_SAMPLE_HITS)
    hot_counts_df = (
        rows.select(key)
        .sample(sample_threshold / threshold, seed=0)
        .groupBy(key)
        .count()
        .filter(f"count > {sample_threshold}")
    )
    hot_keys = [
        row[key]
        for row in hot_counts_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
    if not hot_keys:
        return None
    is_non_null_hot = F.isnotnull(key) & F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    return is_non_null_hot | F.isnull(key) if None in hot_keys else is_non_null_hot


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to every row. Null keys compare equal.

    Non-hot groups use a single window. Groups whose first key is hot are aggregated map-side and
    joined back, so their rows are never shuffled to a single task.
    """
    window = Window.partitionBy(*keys)
    window_exprs = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    is_hot = find_hot_keys(rows, keys[0])
    if is_hot is None:
        return rows.withColumns(window_exprs)
    hot_df = rows.filter(is_hot)
    hot_aggregates_df = hot_df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return (
        rows.filter(~is_hot)
        .withColumns(window_exprs)
        .unionByName(join_null_safe(hot_df, hot_aggregates_df, keys))
    )


def skew_aware_left_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` to a ``table`` of any size that has one row per ``key``.

    The table's rows for hot keys (at most ``MAX_HOT_KEYS``) are broadcast to avoid shuffling the
    skewed rows.
    """
    is_hot = find_hot_keys(rows, key)
    if is_hot is None:
        return rows.join(table, key, "left")
    hot_joined_df = rows.filter(is_hot).join(
        F.broadcast(table.filter(is_hot)), key, "left"
    )
    return rows.filter(~is_hot).join(table, key, "left").unionByName(hot_joined_df)
