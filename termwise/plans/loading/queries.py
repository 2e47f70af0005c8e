"""Load jobs that use the warehouse in a data folder as their source. The source folder is never modified."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from termwise.plans.loading.append import append_load
from termwise.plans.loading.store import WarehouseStore
from termwise.sources.datasets import read_pending_load
from termwise.sources.jdbc import Database, embedded_database
from termwise.sources.storage import qualify_path, materialize, new_scratch_path
from termwise.warehouse import Warehouse


def append_pending_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the pending load to a copy of the warehouse and return each row's outcome."""
    pending = read_pending_load(spark, data_dir)
    target_store = WarehouseStore(spark, output or new_scratch_path(spark, "warehouse"))
    if target_store.location == qualify_path(spark, data_dir):
        raise ValueError("The copy cannot replace the warehouse that it is made from")
    target_store.copy_from(Warehouse.read(spark, data_dir))
    return append_load(target_store, pending, "pending")
