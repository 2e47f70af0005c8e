"""Validation of declared table constraints, which a file-based warehouse does not enforce itself.

Key checks first aggregate only the key columns to find invalid values. The full rows are joined to
those values only if any exist, so a valid load is never shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.model import TABLES, Field
from termwise.operators.frames import union_all
from termwise.operators.joins import broadcast_if_small
from termwise.sources.storage import materialize

OUTCOME_COLUMN = "outcome"
LOADED = "loaded"
NOT_NULL = "not_null"
TYPE = "type"
FOREIGN_KEY = "foreign_key"
PRIMARY_KEY = "primary_key"
REJECTION_SCHEMA = f"tabla string, key bigint, {OUTCOME_COLUMN} string, record string"


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns, cast to their declared types. Measures are rounded half away from zero."""
    return df.selectExpr(
        *(f"{_stored(field)} AS {field.name}" for field in TABLES[table].fields)
    )


def stored_value(field: Field) -> Column:
    """Cast the column to its declared type, returning null for unparseable, NaN, infinite or out-of-range values."""
    return F.expr(_stored(field))


def violates_type(field: Field) -> Column:
    """Return whether the value is invalid for the field's declared type."""
    return F.expr(_type_violation_sql(field))


def find_orphan_keys(
    children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign key values with no parent row, as ``tabla``, ``columna``, ``key`` and a ``rows`` count."""
    foreign_keys = [
        (name, field) for name in children for field in TABLES[name].foreign_keys
    ]

    def unpivot_foreign_keys(name: str) -> DataFrame:
        stack_args = [
            f"{fk_index}, {_stored(field)}"
            for fk_index, (child, field) in enumerate(foreign_keys)
            if child == name
        ]
        return children[name].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link, key)"
        )

    # Aggregate by foreign key index, then attach table and column names to the distinct keys only.
    fk_structs = ", ".join(
        f"struct('{child}' AS tabla, '{field.name}' AS columna, '{field.parent}' AS parent)"
        for child, field in foreign_keys
    )
    counts = (
        union_all(map(unpivot_foreign_keys, children))
        .filter("key IS NOT NULL")
        .groupBy("link", "key")
        .count()
    )
    counts = counts.selectExpr(
        f"array({fk_structs})[link] AS link", "key", "count AS rows"
    ).select("link.*", "key", "rows")
    parent_keys = _union_primary_keys(
        {field.parent: parents[field.parent] for _, field in foreign_keys}
    )
    parent_keys = parent_keys.selectExpr("tabla AS parent", "key").distinct()
    return counts.join(parent_keys, ["parent", "key"], "left_anti").select(
        "tabla", "columna", "key", "rows"
    )


def repeated_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate or null primary key values, with the same schema as :func:`find_orphan_keys`."""
    counts = (
        _union_primary_keys(tables)
        .groupBy("tabla", "columna", "key")
        .agg(F.count("*").alias("rows"))
    )
    return counts.filter("rows > 1 OR key IS NULL")


def validate_constraints(
    tables: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    unique_keys: bool = True,
) -> dict[str, DataFrame]:
    """Add an ``outcome`` column to each table: the first constraint type that the row violates, or ``loaded``.

    The order is ``not_null``, ``type``, ``foreign_key`` and, if ``unique_keys`` is set, ``primary_key``,
    which flags every row with a duplicate key. Input columns may be strings or any numeric type.
    The primary key column may be absent if surrogate keys are assigned at load time.
    """
    children = {name: df for name, df in tables.items() if TABLES[name].foreign_keys}
    key_checks = [find_orphan_keys(children, parents)] if children else []
    if unique_keys:
        key_checks.append(repeated_keys(tables))
    invalid_keys = {name: {} for name in tables}
    if key_checks:
        violations = materialize(union_all(key_checks), "offending-keys")
        for name, column in violations.select("tabla", "columna").distinct().collect():
            invalid_keys[name][column] = broadcast_if_small(violations).filter(
                f"tabla = '{name}' AND columna = '{column}'"
            )
    return {
        name: _with_outcome(df, name, invalid_keys[name]) for name, df in tables.items()
    }


def get_rejected_rows(validated_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rows rejected by :func:`validate_constraints` as ``tabla``, ``key``, ``outcome`` and a JSON ``record``."""
    return union_all(
        df.filter(f"{OUTCOME_COLUMN} != '{LOADED}'").selectExpr(
            f"'{name}' AS tabla",
            f"{_stored(TABLES[name].fields[0])} AS key",
            OUTCOME_COLUMN,
            f"to_json(struct({', '.join(TABLES[name].columns)})) AS record",
        )
        for name, df in validated_tables.items()
    )


def _with_outcome(
    df: DataFrame, table_name: str, invalid_keys: Mapping[str, DataFrame]
) -> DataFrame:
    table, columns = TABLES[table_name], df.columns
    fields = [
        field
        for field in table.fields
        if field.name in columns or field.name != table.key
    ]
    violation_predicates = {
        NOT_NULL: [
            f"{field.name} IS NULL"
            for field in fields
            if field.required or field.name == table.key
        ],
        TYPE: [f"({_type_violation_sql(field)})" for field in fields],
        FOREIGN_KEY: [],
        PRIMARY_KEY: [],
    }
    for field in fields:
        if field.name in invalid_keys:
            keys = invalid_keys[field.name].selectExpr(f"key AS _bad_{field.name}")
            df = df.join(keys, F.expr(f"{_stored(field)} = _bad_{field.name}"), "left")
            violation_predicates[FOREIGN_KEY if field.parent else PRIMARY_KEY].append(
                f"_bad_{field.name} IS NOT NULL"
            )
    when_clauses = " ".join(
        f"WHEN {' OR '.join(predicates)} THEN '{outcome}'"
        for outcome, predicates in violation_predicates.items()
        if predicates
    )
    return df.selectExpr(
        *columns, f"CASE {when_clauses} ELSE '{LOADED}' END AS {OUTCOME_COLUMN}"
    )


def _union_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    primary_keys = {name: TABLES[name].fields[0] for name in tables}
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS tabla", f"'{key.name}' AS columna", f"{_stored(key)} AS key"
        )
        for name, key in primary_keys.items()
    )


def _stored(field: Field) -> str:
    return f"try_cast({field.name} AS {field.type})"


def _type_violation_sql(field: Field) -> str:
    if field.limit:
        return f"length({field.name}) > {field.limit}"
    return f"{field.name} IS NOT NULL AND {_stored(field)} IS NULL"
