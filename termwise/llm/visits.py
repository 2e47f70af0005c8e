"""Probe an index, split into shards of bounded size, with any number of streamed rows.

A cogroup would load all of a shard's probe rows at once. Here only the shard's index rows are held
in memory, and the probe rows are streamed in Arrow batches.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.session import get_shuffle_partitions

ShardProbeFunction = Callable[[pa.Table, Iterable[pa.Table]], Iterable[pa.RecordBatch]]


def probe_shards(
    index_df: DataFrame,
    probe_df: DataFrame,
    sort_column: str,
    visit: ShardProbeFunction,
    schema: str,
) -> DataFrame:
    """Return the output of ``visit(index_table, probe_batches)`` for each ``shard`` that has index rows.

    Both sides are sorted by ``sort_column``. Columns missing from one side are filled with nulls.
    """
    combined = index_df.withColumn("visiting", F.lit(0))
    combined = combined.unionByName(
        probe_df.withColumn("visiting", F.lit(1)), allowMissingColumns=True
    )
    # Shard ids are consecutive, so assigning them round-robin avoids the skew of hash partitioning.
    partitioned = combined.repartitionById(
        get_shuffle_partitions(combined.sparkSession), F.col("shard").cast("int")
    )
    return partitioned.sortWithinPartitions(
        "shard", "visiting", sort_column
    ).mapInArrow(partial(_run_shard_probes, visit=visit), schema)


def _run_shard_probes(
    batches: Iterable[pa.RecordBatch], visit: ShardProbeFunction
) -> Iterator[pa.RecordBatch]:
    for _, chunks in groupby(
        _split_by_shard_and_side(batches), key=lambda chunk: chunk["shard"][0].as_py()
    ):
        index_chunks, probe_chunks = [], ()
        for chunk in chunks:
            if chunk["visiting"][0].as_py():
                probe_chunks = chain([chunk], chunks)
                break
            index_chunks.append(chunk)
        if index_chunks:
            yield from visit(pa.concat_tables(index_chunks), probe_chunks)


def _split_by_shard_and_side(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split the batches wherever the shard or the side (index or probe) changes."""
    for batch in batches:
        boundaries = (
            np.flatnonzero(
                np.diff(batch["shard"].to_numpy())
                | np.diff(batch["visiting"].to_numpy())
            )
            + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield pa.table(batch.slice(start, stop - start))
