"""Check a pending load against the warehouse's constraints before anything is written.

``pending`` maps a warehouse table name to its pending rows, whose line numbers are in ``linea``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.model import TABLES, Field
from termwise.operators.constraints import (
    violates_type,
    find_orphan_keys,
    repeated_keys,
    stored_value,
)
from termwise.operators.frames import union_all
from termwise.operators.joins import broadcast_if_few_keys, join_null_safe
from termwise.sources.storage import materialize
from termwise.warehouse import Warehouse


def find_primary_key_conflicts(
    warehouse: Warehouse, pending: Mapping[str, DataFrame], table_name: str
) -> DataFrame:
    """Return the primary keys of ``table_name`` that would be duplicated or null. One variant means identical rows.

    The conflicting keys are found first, so that only their rows are compared on all columns.
    """
    table = TABLES[table_name]
    rows = _union_with_pending(warehouse, pending, table_name)
    if table_name in pending and table.key not in pending[table_name].columns:
        rows = rows.filter("linea IS NULL")
    conflicting_keys = materialize(
        repeated_keys({table_name: rows}).selectExpr(f"key AS {table.key}"),
        "repeated-keys",
    )
    variants = (
        join_null_safe(
            rows, broadcast_if_few_keys(conflicting_keys), [table.key], "left_semi"
        )
        .groupBy(*table.columns)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("count(linea) AS pending"),
            F.expr("min(linea) AS linea"),
        )
    )
    return variants.groupBy(table.key).agg(
        F.expr("sum(copies - pending) AS stored_rows"),
        F.expr("sum(pending) AS pending_rows"),
        F.expr("count(*) AS variants"),
        F.expr("min(linea) AS first_linea"),
    )


def find_unresolved_foreign_keys(
    warehouse: Warehouse, pending: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each foreign key value with no stored or pending parent row, and the number of rows referencing it."""
    tables = {name: _union_with_pending(warehouse, pending, name) for name in TABLES}
    child_tables = {
        name: df for name, df in tables.items() if TABLES[name].foreign_keys
    }
    return find_orphan_keys(child_tables, tables).withColumnsRenamed(
        {"key": "missing_key", "rows": "bad_rows"}
    )


def count_required_nulls(
    warehouse: Warehouse, pending: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the nulls in every required column, including columns with none, in one scan per table."""

    def count_nulls(table_name: str) -> DataFrame:
        count_exprs = ", ".join(
            f"struct('{table_name}' AS tabla, '{field.name}' AS columna, count(*) AS checked_rows,"
            f" count_if({field.name} IS NULL) AS null_rows, min(if({field.name} IS NULL, linea, NULL)) AS first_linea)"
            for field in TABLES[table_name].fields
            if field.required
        )
        return _union_with_pending(warehouse, pending, table_name).selectExpr(
            f"array({count_exprs}) AS counts"
        )

    return union_all(map(count_nulls, TABLES)).selectExpr("inline(counts)")


def find_type_violations(pending_rows: DataFrame, table_name: str) -> DataFrame:
    """Return the values in ``pending_rows`` that ``table_name`` would reject (too long, overflow) or round."""
    fields = [
        field for field in TABLES[table_name].fields if field.limit or field.is_decimal
    ]
    violations = F.array_compact(F.array(*map(_check_type_conversion, fields)))
    return pending_rows.select("linea", F.inline(violations))


def _check_type_conversion(field: Field) -> Column:
    def build_violation(problem: str, value: Column) -> Column:
        stored = value.cast("decimal(12,2)").alias("stored_value")
        return F.struct(
            F.lit(field.name).alias("columna"), F.lit(problem).alias("problem"), stored
        )

    if field.limit:
        return F.when(violates_type(field), build_violation("too_long", F.lit(None)))
    stored = stored_value(field)
    overflow_check = F.when(
        violates_type(field), build_violation("overflow", F.lit(None))
    )
    return overflow_check.when(
        stored.cast("double") != F.col(field.name), build_violation("rounded", stored)
    )


def _union_with_pending(
    warehouse: Warehouse, pending: Mapping[str, DataFrame], table_name: str
) -> DataFrame:
    stored = warehouse[table_name].selectExpr("*", "bigint(NULL) AS linea")
    return union_all([stored, pending[table_name]]) if table_name in pending else stored
