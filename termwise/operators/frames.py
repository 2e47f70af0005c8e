"""Helpers for combining, reshaping and executing DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def label_rows(
    spark: SparkSession, col_name: str, labels: Iterable[str | None]
) -> DataFrame:
    """Return one row per label. Union these with the data before grouping to include empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels)).cast("array<string>")).alias(col_name)
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each named DataFrame in a single query."""
    tagged_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | dict(tagged_df.groupBy("name").count().collect())


def unpivot_columns(
    columns: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Build a generator that unpivots ``columns``, with keys in ``name_col`` and values in ``value_col``."""
    stack_args = [
        arg for label, column in columns.items() for arg in (F.lit(label), column)
    ]
    return F.stack(F.lit(len(columns)), *stack_args).alias(name_col, value_col)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has fewer splits than cores, to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
