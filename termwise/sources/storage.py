"""Utilities for Hadoop-compatible file systems, and shared scratch storage for truncating lineage."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Entries an incomplete write can leave behind: staging directories, part files and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"_temporary|\.spark-staging|part-\d|\w+=")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it exists; otherwise fail fast with ``FileNotFoundError``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``: absolute and with its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_hidden_entries(spark: SparkSession, folder: str) -> Iterator:
    """Yield the paths under ``folder`` whose names start with ``_`` or ``.``, as one JVM string array per depth."""
    jvm, (fs, _) = spark._jvm, _get_filesystem_and_path(spark, folder)

    def glob_status(pattern: str):
        return fs.globStatus(_get_filesystem_and_path(spark, pattern)[1])

    visible_glob = folder.rstrip("/")
    while glob_status(visible_glob):
        if hidden_statuses := glob_status(f"{visible_glob}/[_.]*"):
            paths = to_jvm_sequence(
                spark, jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(hidden_statuses)
            )
            joined_paths = paths.addString(
                jvm.scala.collection.mutable.StringBuilder(), "\n"
            )
            yield jvm.java.util.regex.Pattern.compile("\n").split(joined_paths)
        visible_glob += "/[^_.]*"


def to_jvm_sequence(spark: SparkSession, array):
    """Wrap a JVM array as a Scala ``Seq`` for Spark's JVM APIs, without copying its elements to Python."""
    return spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(array)


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Read a small metadata file as text, or return ``None`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, overwriting any existing one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` if it is missing, empty or a previous Spark output; otherwise raise ``FileExistsError``.

    Overwriting deletes the directory's contents, so this guards against a mistyped output path.
    """
    if exists(spark, folder) and not is_complete(spark, folder):
        unexpected_entries = [
            name
            for name in list_children(spark, folder)
            if not _SPARK_OUTPUT_PATTERN.match(name)
        ]
        if unexpected_entries:
            raise FileExistsError(
                f"Will not overwrite {folder}: it holds {unexpected_entries[0]}, which no job wrote"
            )
    return folder


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame backed by the written files."""
    writer = rows.write.option(SUCCESS_MARKER_SETTING, True)
    writer.parquet(
        require_safe_to_overwrite(rows.sparkSession, path),
        mode="overwrite",
        compression=compression,
    )
    return read_table(rows.sparkSession, path, rows.schema)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(require_path(spark, path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a :func:`write_table` to ``path`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    scratch_dir = _get_scratch_folder(
        spark.sparkContext.applicationId, _get_checkpoint_dir(spark)
    )
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` to a scratch table that survives executor loss.

    Downstream reads get column pruning and accurate size statistics, so joins broadcast the table
    if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffle it otherwise.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, label), compression)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termwise-"))
    return sc.getCheckpointDir()


@cache
def _get_scratch_folder(application: str, shared_folder: str) -> str:
    return f"{shared_folder}/termwise-{application}-{uuid.uuid4().hex[:8]}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
