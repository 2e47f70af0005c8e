"""Integrity reports over the warehouse and the pending load in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from termwise.model import DIM_STUDENT
from termwise.operators.frames import union_all
from termwise.plans.integrity import preflight
from termwise.plans.integrity.rules import find_rule_violations, find_measure_mismatches
from termwise.sources.datasets import PENDING_TABLES, read_pending, read_pending_load
from termwise.warehouse import Warehouse


def check_primary_keys(
    spark: SparkSession, data_dir: str, table: str = DIM_STUDENT
) -> DataFrame:
    """Return the primary keys of ``table`` (any of the twelve) that would be null or duplicated after the pending load."""
    pending = (
        {table: read_pending(spark, data_dir, table)} if table in PENDING_TABLES else {}
    )
    return preflight.find_primary_key_conflicts(
        Warehouse.read(spark, data_dir), pending, table
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys that would not resolve after the pending load."""
    return preflight.find_unresolved_foreign_keys(
        Warehouse.read(spark, data_dir), read_pending_load(spark, data_dir)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column across stored and pending rows."""
    return preflight.count_required_nulls(
        Warehouse.read(spark, data_dir), read_pending_load(spark, data_dir)
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending values that the declared column types would round or reject."""
    return union_all(
        preflight.find_type_violations(pending_rows, table).selectExpr(
            f"'{PENDING_TABLES[table]}' AS tabla", "*"
        )
        for table, pending_rows in read_pending_load(spark, data_dir).items()
    )


def check_model_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students and facts that satisfy the constraints but violate the model's business rules."""
    return find_rule_violations(Warehouse.read(spark, data_dir))


def reconcile_money_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored losses and debts that are missing, differ from their recomputed values or cannot be verified."""
    return find_measure_mismatches(Warehouse.read(spark, data_dir))
