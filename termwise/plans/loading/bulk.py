"""All-or-nothing bulk load of model CSV files into a newly created warehouse."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.model import FACT_ENROLLMENT, TABLES, Field
from termwise.operators.constraints import get_rejected_rows, validate_constraints
from termwise.operators.frames import (
    label_rows,
    empty_frame,
    run_concurrently,
    union_all,
)
from termwise.operators.numbering import with_row_numbers
from termwise.plans.loading.store import WarehouseStore
from termwise.sources import storage
from termwise.sources.csv_records import CsvFiles
from termwise.sources.folders import PATH

log = logging.getLogger(__name__)


def load_model_files(store: WarehouseStore, folder: str) -> DataFrame:
    """Recreate the warehouse, then load the model files in ``folder`` if no row violates a constraint.

    Returns each table's ``source_rows``, ``bad_rows`` and ``loaded_rows`` (counted after the load).
    Invalid rows are written to the warehouse's ``rejected`` folder.
    """
    tables = read_model_files(store.spark, folder)
    store.recreate()
    rejected_df = storage.write_table(
        get_rejected_rows(validate_constraints(tables, tables)),
        f"{store.location}/rejected",
    )
    if rejected_df.isEmpty():
        store.load(tables)
    else:
        log.error(
            "Nothing was loaded; the rows that break constraints are in %s/rejected",
            store.location,
        )

    def flag_rows(dfs: Mapping[str, DataFrame], flag_col: str) -> DataFrame:
        return union_all(
            df.selectExpr(f"'{name}' AS tabla", f"true AS {flag_col}")
            for name, df in dfs.items()
        )

    parts = [
        label_rows(store.spark, "tabla", TABLES),
        flag_rows(tables, "source_rows"),
        rejected_df.selectExpr("tabla", "true AS bad_rows"),
        flag_rows(store.read().tables(), "loaded_rows"),
    ]
    counts = (
        F.count(flag_col).alias(flag_col)
        for flag_col in ("source_rows", "bad_rows", "loaded_rows")
    )
    return union_all(parts).groupBy("tabla").agg(*counts)


def read_model_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each table's declared columns from the file or folder named after it (case-insensitive, ``.csv`` optional).

    Values remain strings until validation, so an unparseable value is reported instead of being
    cast to null. A missing file is treated as an empty table. Large files are read in parallel.
    A record that does not match its header is read as all nulls and fails validation.
    """
    entries = storage.list_children(spark, storage.require_path(spark, folder))
    paths = {
        entry.lower().removesuffix(".csv"): f"{folder}/{entry}" for entry in entries
    }
    read_tasks = (
        partial(_read_model_file, spark, name, paths.get(name)) for name in TABLES
    )
    return dict(zip(TABLES, run_concurrently(spark, read_tasks)))


def _read_model_file(spark: SparkSession, name: str, path: str | None) -> DataFrame:
    table = TABLES[name]
    if path is None:
        log.warning("There is no model file for %s; skipping it", name)
        return empty_frame(spark, table.schema)
    files = CsvFiles.read(spark, path)
    files.folder.refuse_skipped()
    df = files.by_header(
        {
            field.name: [field.name, field.synonym or field.name]
            for field in table.fields
        }
    )
    missing_columns = {
        column
        for (column,) in df.filter("record_no = 1")
        .select(F.explode("absent"))
        .distinct()
        .collect()
    }
    if name == FACT_ENROLLMENT and table.key in missing_columns:
        missing_columns.remove(table.key)
        df = with_row_numbers(df.drop("text"), [PATH, "record_no"], table.key)
    if missing_required := [
        field.name
        for field in table.fields
        if field.name in missing_columns and field.default is None
    ]:
        raise ValueError(f"{path} has no column {missing_required[0]}")
    df = df.selectExpr(
        *(
            f"{_build_default_value_sql(field)} AS {field.name}"
            for field in table.fields
        )
    )
    # Materialize the two large tables because validation scans them several times, a few columns at a time.
    return storage.materialize(df, name) if table.foreign_keys else df


def _build_default_value_sql(field: Field) -> str:
    if field.default is None:
        return field.name
    return (
        f"if(array_contains(absent, '{field.name}'), '{field.default}', {field.name})"
    )
