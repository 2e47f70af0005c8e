"""Deduplication operators that keep one row per group."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``, with all columns. Null keys compare equal.

    Spark applies the limit both before and after the shuffle, so each input partition shuffles only
    one row per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def highest_per_group(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` per group. The column must be unique and non-null.

    For numeric and date columns this runs as a hash aggregation with no sort, and columns unused
    downstream are pruned.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.expr(f"max_by({name}, {sequence_col}) AS {name}") for name in value_cols)
    )


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream on the non-null integer ``id_col``, keeping the first row seen.

    Streaming deduplication shuffles all duplicates of a key to one task. Each Arrow batch is
    deduplicated before the shuffle so that a heavily duplicated row cannot stall that task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(
                batch.column(id_col).to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )
