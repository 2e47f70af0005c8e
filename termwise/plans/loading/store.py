"""Warehouse storage: twelve typed Parquet tables registered in a catalog database."""

import hashlib
import json
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.text import sql_literal
from termwise.model import FACT_ENROLLMENT, LOAD_TIERS, DIM_STUDENT, TABLES
from termwise.operators.constraints import conform_to_schema
from termwise.operators.frames import empty_frame, run_concurrently
from termwise.sources import storage
from termwise.sources.datasets import get_table_path
from termwise.warehouse import Warehouse

_LAYOUT_FILE = "_layout.json"


class WarehouseStore:
    """Creates and loads the tables under ``location``, which any report can use as its data folder.

    Each table load is a single Spark write whose files are committed only after all its tasks succeed.
    The tables are also registered in ``database``, which defaults to a name derived from the location.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        self.database = (
            database
            or f"termwise_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )

    @property
    def generation(self) -> str:
        """An id that changes whenever the tables are recreated."""
        return self._layout()["generation"]

    def read(self) -> Warehouse:
        """Read the current state of the tables."""
        return Warehouse.read(self.spark, self.location)

    def recreate(self, buckets: int | None = None) -> None:
        """Drop the twelve tables and recreate them empty.

        If ``buckets`` is set, the student and fact tables are bucketed by ``id_alumno``. Their join,
        the largest in nearly every report, then needs no shuffle in ``Warehouse.in_database``,
        but Spark can no longer apply skew join optimization to it.
        """
        layout = {"generation": uuid.uuid4().hex, "buckets": buckets}
        storage.write_metadata_file(
            self.spark, f"{self.location}/{_LAYOUT_FILE}", json.dumps(layout)
        )
        self._create_database()
        run_concurrently(self.spark, (partial(self._recreate, name) for name in TABLES))

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables, loading parents before children. This operation is idempotent."""
        for tier in LOAD_TIERS:
            insert_tasks = (
                partial(self._insert, name, tables[name], overwrite=True)
                for name in tier
                if name in tables
            )
            run_concurrently(self.spark, insert_tasks)

    def copy_from(self, warehouse: Warehouse) -> None:
        """Replace all tables with a copy of ``warehouse``, without revalidating its rows."""
        tables = warehouse.tables()
        self.recreate()
        copy_tasks = (
            partial(storage.write_table, df, get_table_path(self.location, name))
            for name, df in tables.items()
        )
        run_concurrently(self.spark, copy_tasks)

    def append(self, name: str, df: DataFrame) -> None:
        self._insert(name, df, overwrite=False)

    def _insert(self, name: str, df: DataFrame, overwrite: bool) -> None:
        # Without a persistent metastore, the data files survive a restart but the catalog entry does not.
        if not self.spark.catalog.tableExists(self._qualified(name)):
            self._create_database()
            self._create(name)
        conformed_df = conform_to_schema(df, name)
        if buckets := self._buckets(name):
            # Repartition by the bucket key; otherwise every task would write a file for every bucket.
            conformed_df = conformed_df.repartition(buckets, "id_alumno")
        conformed_df.write.insertInto(self._qualified(name), overwrite=overwrite)

    def _recreate(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")
        self._create(name)
        # Dropping an external table does not delete its data files.
        if storage.list_children(
            self.spark,
            storage.require_safe_to_overwrite(
                self.spark, get_table_path(self.location, name)
            ),
        ):
            self._insert(
                name, empty_frame(self.spark, TABLES[name].schema), overwrite=True
            )

    def _create(self, name: str) -> None:
        path = get_table_path(self.location, name)
        storage.make_folder(self.spark, path)
        columns_ddl = ", ".join(
            f"{field.name} {field.sql_type}" for field in TABLES[name].fields
        )
        buckets = self._buckets(name)
        bucket_clause = (
            f"CLUSTERED BY (id_alumno) INTO {buckets} BUCKETS" if buckets else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._qualified(name)} ({columns_ddl}) USING parquet {bucket_clause} LOCATION {sql_literal(path)}"
        )

    def _create_database(self) -> None:
        # Dropping a database deletes its folder, so use a separate empty one to protect the table data.
        database_location = sql_literal(f"{self.location}/_catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {database_location}"
        )

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.{name}"

    def _buckets(self, name: str) -> int | None:
        return (
            self._layout()["buckets"]
            if name in (DIM_STUDENT, FACT_ENROLLMENT)
            else None
        )

    def _layout(self) -> dict:
        return json.loads(
            storage.read_metadata_file(
                self.spark,
                storage.require_path(self.spark, f"{self.location}/{_LAYOUT_FILE}"),
            )
        )
