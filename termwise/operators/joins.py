"""Null-safe joins and size-checked broadcast hints.

A DataFrame over the threshold is returned without a hint. Its join then shuffles, and adaptive
query execution splits any skewed partitions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.sources.storage import materialize

BROADCAST_BYTES_SETTING = "spark.termwise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024

# The default takes about 300 MB as a hash table.
BROADCAST_KEYS_SETTING = "spark.termwise.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 4_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored dimension table if its files are small, even with auto-broadcast disabled.

    Dimension keys have low cardinality, so shuffling the fact table on one would leave most tasks idle.
    The hint propagates through filters and projections of the result.
    """
    return (
        F.broadcast(table)
        if estimate_size_bytes(table) <= _get_broadcast_threshold(table)
        else table
    )


def find_broadcastable_parts(
    table: DataFrame, column: str, values: Sequence[str], row_bytes: Column
) -> set[str]:
    """Return the ``values`` of ``column`` whose rows in a stored table fit within the broadcast threshold."""
    if estimate_size_bytes(table) <= _get_broadcast_threshold(table):
        return set(values)
    bytes_by_value = dict(
        table.filter(F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.sum(row_bytes))
        .collect()
    )
    return {
        value
        for value in values
        if (bytes_by_value.get(value) or 0) <= _get_broadcast_threshold(table)
    }


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the file size of ``table`` from optimizer statistics, without running a job."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_few_keys(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table of short keys if its row count is within the limit.

    Keys compress so well that file size is a poor estimate of their size in memory.
    """
    max_keys = int(
        keys_df.sparkSession.conf.get(
            BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS)
        )
    )
    return F.broadcast(keys_df) if keys_df.count() <= max_keys else keys_df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def semi_join_batch(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose ``keys`` occur in ``batch_df``, using a null-safe semi join.

    Keys must be short. If there are few enough distinct keys to broadcast, the table is filtered during the scan.
    """
    batch_keys_df = materialize(batch_df.select(*keys).distinct(), "keys")
    return join_null_safe(df, broadcast_if_few_keys(batch_keys_df), keys, "left_semi")


def _get_broadcast_threshold(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
