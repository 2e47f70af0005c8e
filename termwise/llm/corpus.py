"""Corpus table readers and column expressions shared by all operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.operators.joins import estimate_size_bytes
from termwise.sources.datasets import get_table_path
from termwise.sources.storage import require_path

# ASCII whitespace, for use inside a regex character class. A word is a run of any other characters.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# By default, Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(require_path(spark, get_table_path(data_dir, name)))


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches sent to Python to about 2 MB. Larger rows are not split.

    With Spark's default, a batch of texts can grow to tens of megabytes. A task holds several off-heap
    copies of it, in the JVM and in its Python worker, and neither releases that memory afterwards.
    """
    spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def whole_text(text: Column | str) -> Column:
    """Normalize text for the operators: null becomes empty, and invalid UTF-8 bytes become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give every core a split. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the text normalized by :func:`whole_text`, with enough partitions to use every core."""
    return repartition_if_small(docs).select(
        F.col("doc_id").cast("bigint"), whole_text("text").alias("text")
    )


def in_fold(key: str, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``key`` as a string, modulo ``num_folds``, equals ``fold``. Null keys are in no fold."""
    return (F.crc32(F.col(key).cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.aggregate(
        F.array(), value, lambda acc, _: acc, lambda bound_value: body(bound_value)
    )


def json_literal(value: list | dict, schema: str) -> Column:
    """Build a large or nested constant. It is sent to the JVM as one string, which the optimizer folds into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``doc`` struct so that intermediate columns cannot collide with the caller's columns."""
    return docs.select(F.struct("*").alias("doc"))


def unpack_rows(df: DataFrame, text: Column) -> DataFrame:
    """Reverse :func:`pack_rows` and replace ``text``. If ``n_chars`` exists, update it where the text changed."""
    df = df.select("doc", text.alias("new_text"))
    doc = F.col("doc").withField("text", F.col("new_text"))
    doc_schema = df.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        new_length = F.length("new_text").cast(doc_schema["n_chars"].dataType)
        is_unchanged = F.col("new_text").eqNullSafe(F.col("doc.text"))
        doc = doc.withField(
            "n_chars", F.when(is_unchanged, F.col("doc.n_chars")).otherwise(new_length)
        )
    return df.select(doc.alias("doc")).select("doc.*")
