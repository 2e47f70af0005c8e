"""Queries for inspecting the stored output of a completed build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.model import (
    DEBT_COLUMN,
    GRADE_COLUMN,
    LOSS_COLUMN,
    PERSON_ID_COLUMN,
    TABLES,
)
from termwise.operators.frames import label_rows, union_all
from termwise.plans.loading.etl import WarehouseBuild
from termwise.records import LEVEL_COL
from termwise.warehouse import DROPOUT_DATE_COL


def read_loaded_facts(build: WarehouseBuild) -> DataFrame:
    """Return the loaded fact rows with their student, level and program."""
    return (
        build.store.read()
        .facts(PERSON_ID_COLUMN, LEVEL_COL, "carrera")
        .selectExpr(
            "id_hecho",
            "id_alumno",
            PERSON_ID_COLUMN,
            LEVEL_COL,
            "carrera",
            GRADE_COLUMN,
            DROPOUT_DATE_COL,
            f"double({LOSS_COLUMN}) AS {LOSS_COLUMN}",
            f"double({DEBT_COLUMN}) AS {DEBT_COLUMN}",
        )
    )


def compute_table_stats(build: WarehouseBuild) -> DataFrame:
    """Count the loaded rows, distinct keys and quarantined rows of each table."""
    table_names_df = label_rows(build.spark, "tabla", TABLES)
    loaded_df = union_all(
        df.selectExpr(
            f"'{name}' AS tabla", f"{TABLES[name].key} AS key", "true AS loaded"
        )
        for name, df in build.store.read().tables().items()
    )
    rejected_df = build.rejected_rows().selectExpr("tabla", "false AS loaded")
    return (
        union_all([table_names_df, loaded_df, rejected_df])
        .groupBy("tabla")
        .agg(
            F.expr("count_if(loaded) AS loaded_rows"),
            F.expr("count(DISTINCT key) AS distinct_keys"),
            F.expr("count_if(NOT loaded) AS quarantined_rows"),
        )
    )
