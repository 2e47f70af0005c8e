"""A merge-on-read table that supports small upserts without a full rewrite.

Each write creates a delta: a Parquet directory named after its version, visible only once the write
completes. An interrupted write therefore leaves the previous state readable, and a weekly batch writes
only its own rows. All directories share the same bucketing, so a batch reads only the buckets of its keys
and directories are merged without a shuffle. Superseded directories are no longer read and may be archived.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termwise.operators.frames import empty_frame, union_all
from termwise.operators.joins import broadcast_if_few_keys, estimate_size_bytes
from termwise.session import get_shuffle_partitions
from termwise.sources import storage
from termwise.sources.bucketed import read_bucketed, write_bucketed

# Directory types: a single delta, all deltas since the last snapshot compacted together, or a full snapshot.
_CHANGES = "changes"
_FOLDED = "folded"
_SNAPSHOT = "snapshot"

# A union preserves bucketing only if its inputs' bucket columns have no table qualifier, so use an alias.
_KEY_COL = "_key"

# Above this many keys per bucket, a batch touches nearly every bucket, so pruning no longer helps.
_KEYS_PER_BUCKET = 4


@dataclass(frozen=True)
class KeyedTable:
    """An upsert table: written rows replace all earlier rows with the same ``keys`` (compared null-safely).

    Without keys, the table is append-only. Rows are bucketed by the first key, falling back to ``bucket_by``;
    the bucket count is the session's shuffle partition count at the first write. Every ``max_changes`` deltas
    are compacted into one, or into a new snapshot once they reach half the current snapshot's size.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str] = ()
    max_changes: int = 20
    bucket_by: str | None = None

    def is_created(self) -> bool:
        return bool(self._live_folders())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were before version ``before`` was written."""
        return self._combine(self._live_folders(before))

    def rows_for(self, batch_df: DataFrame, before: int | None = None) -> DataFrame:
        """Filter :meth:`read` to the bucket column values, including null, in a materialized ``batch_df``."""
        folders = self._live_folders(before)
        if not folders:
            return self._combine(folders)
        keys_df = batch_df.select(F.col(self._bucket_key).alias(_KEY_COL)).distinct()
        max_keys = _KEYS_PER_BUCKET * self._buckets
        key_values = [
            value
            for (value,) in keys_df.orderBy(F.asc_nulls_first(_KEY_COL)).take(
                max_keys + 1
            )
        ]
        if len(key_values) > max_keys:
            keys_df = broadcast_if_few_keys(
                keys_df.repartition(self._buckets, _KEY_COL)
            )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if len(key_values) > max_keys:
                matched_df = df.join(keys_df, _KEY_COL, "left_semi")
            else:
                matched_df = df.filter(
                    F.col(_KEY_COL).isin(
                        [value for value in key_values if value is not None]
                    )
                )
            return (
                matched_df.unionByName(df.filter(F.isnull(_KEY_COL)))
                if None in key_values
                else matched_df
            )

        return self._combine(folders, filter_by_keys)

    def write(
        self, df: DataFrame, version: int | None = None, partitioned: bool = False
    ) -> DataFrame:
        """Write ``df`` as the next delta and return a DataFrame backed by the written files.

        Pass ``version`` to make a retry of the last write idempotent, e.g. after a stream restart.
        Set ``partitioned`` to skip the shuffle if the last shuffle of ``df`` was on the bucket column.
        """
        version = self._next_version() if version is None else version
        written_df = self._store(df, version, _CHANGES, partitioned)
        base, *deltas = self._live_folders()
        if self.keys and len(deltas) >= self.max_changes:
            if 2 * sum(map(self._size, deltas)) >= self._size(
                base
            ) or not base.endswith(_SNAPSHOT):
                self._store(self.read(), version, _SNAPSHOT)
            elif not deltas[-1].endswith(_FOLDED):
                self._store(self._combine(deltas), version, _FOLDED)
        return written_df

    def overwrite(
        self, df: DataFrame, version: int | None = None, partitioned: bool = False
    ) -> DataFrame:
        """Replace the table's contents with ``df`` as a new snapshot. See :meth:`write` for the options."""
        return self._store(
            df,
            self._next_version() if version is None else version,
            _SNAPSHOT,
            partitioned,
        )

    @property
    def _bucket_key(self) -> str | None:
        return next(iter(self.keys), self.bucket_by)

    @cached_property
    def _buckets(self) -> int:
        metadata_path = f"{self.path}/_buckets"
        if not storage.read_metadata_file(self.spark, metadata_path):
            storage.write_metadata_file(
                self.spark, metadata_path, str(get_shuffle_partitions(self.spark))
            )
        return int(storage.read_metadata_file(self.spark, metadata_path))

    @cached_property
    def _fields(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _combine(
        self,
        folders: list[str],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge ``folders``, keeping each key's rows from the latest one that contains it."""
        if not folders:
            return empty_frame(self.spark, self._fields)
        bucket_col = self._bucket_key or _KEY_COL
        dfs = (
            filter_fn(self._open(folder).withColumnRenamed(bucket_col, _KEY_COL))
            for folder in folders
        )
        merged_df = union_all(
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(dfs)
        )
        if self.keys and len(folders) > 1:
            key_window = Window.partitionBy(
                *(_KEY_COL if name == bucket_col else name for name in self.keys)
            )
            merged_df = merged_df.withColumn(
                "_age", F.rank().over(key_window.orderBy("_age"))
            ).filter("_age = 1")
        return merged_df.withColumnRenamed(_KEY_COL, bucket_col).select(
            self._fields.names
        )

    def _open(self, folder: str) -> DataFrame:
        if not self._bucket_key:
            return storage.read_table(self.spark, f"{self.path}/{folder}", self._fields)
        return read_bucketed(
            self.spark,
            f"{self.path}/{folder}",
            self._fields,
            self._bucket_key,
            self._buckets,
        )

    def _size(self, folder: str) -> int:
        return estimate_size_bytes(self._open(folder))

    def _store(
        self, df: DataFrame, version: int, folder_type: str, partitioned: bool = False
    ) -> DataFrame:
        folder = f"{version:012d}-{folder_type}"
        bucket_col = self._bucket_key
        if bucket_col:
            typed_df = df.withColumn(
                bucket_col, F.col(bucket_col).cast(self._fields[bucket_col].dataType)
            )
            pre_partitioned = (
                partitioned and get_shuffle_partitions(self.spark) == self._buckets
            )
            write_bucketed(
                typed_df,
                f"{self.path}/{folder}",
                bucket_col,
                self._buckets,
                pre_partitioned,
            )
        else:
            storage.write_table(df, f"{self.path}/{folder}")
        return self._open(folder)

    def _next_version(self) -> int:
        return max(map(_parse_version, self._live_folders()), default=-1) + 1

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the committed directories not superseded by a later compaction or snapshot, oldest first."""
        live_folders = []
        for folder in reversed(storage.list_children(self.spark, self.path)):
            in_version_range = folder[0].isdigit() and (
                before is None or _parse_version(folder) < before
            )
            is_superseded = (
                live_folders
                and live_folders[0].endswith(_FOLDED)
                and not folder.endswith(_SNAPSHOT)
            )
            if (
                in_version_range
                and not is_superseded
                and storage.is_complete(self.spark, f"{self.path}/{folder}")
            ):
                live_folders.insert(0, folder)
                if folder.endswith(_SNAPSHOT):
                    break
        return live_folders


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])
