"""Read and write Parquet directories in Spark's native bucketed layout.

Spark stores bucketing metadata only in the catalog, so a directory is temporarily registered as a
table while it is written or opened. The table is external, so dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termwise.functions.text import sql_literal
from termwise.sources import storage


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_col: str,
    buckets: int,
    pre_partitioned: bool = False,
) -> None:
    """Overwrite ``path`` with one file per bucket, sorted by ``bucket_col``. Large buckets get several files.

    Set ``pre_partitioned`` to skip the shuffle when ``df`` is already partitioned by bucket.
    """
    spark = df.sparkSession
    if not pre_partitioned:
        bucket_id = F.pmod(F.hash(bucket_col), F.lit(buckets))
        df = (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
    writer = (
        df.write.bucketBy(buckets, bucket_col)
        .sortBy(bucket_col)
        .option(storage.SUCCESS_MARKER_SETTING, True)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=storage.qualify_path(
                spark, storage.require_safe_to_overwrite(spark, path)
            ),
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, bucket_col: str, buckets: int
) -> DataFrame:
    """Read :func:`write_bucketed` output. Filters on ``bucket_col`` prune buckets; joins on it need no shuffle."""
    location = sql_literal(storage.qualify_path(spark, path))
    table_clauses = (
        f"CLUSTERED BY ({bucket_col}) INTO {buckets} BUCKETS LOCATION {location}"
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {table_clauses}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"termwise_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
