"""Append a pending load to the stored warehouse, validating each row against its constraints.

Each row's outcome and key are computed once and persisted to a ledger before any table is modified.
The append then inserts only the ledger keys missing from each table, so it is idempotent: a rerun,
or a restart after a failure at any point, produces the same warehouse.
"""

from collections.abc import Callable, Mapping
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.model import FACT_ENROLLMENT, DIM_STUDENT, TABLES
from termwise.operators.constraints import (
    LOADED,
    OUTCOME_COLUMN,
    PRIMARY_KEY,
    validate_constraints,
)
from termwise.operators.frames import run_concurrently, union_all
from termwise.operators.numbering import with_row_numbers
from termwise.plans.loading.store import WarehouseStore
from termwise.sources import storage

_IS_ACCEPTED = f"{OUTCOME_COLUMN} = '{LOADED}'"


def append_load(
    store: WarehouseStore, pending: Mapping[str, DataFrame], load_name: str
) -> DataFrame:
    """Append the valid student and fact rows of load ``load_name`` and quarantine the rest.

    Returns each row's ``tabla``, ``linea``, ``outcome`` and ``loaded_key``. A load name identifies one
    set of rows: reusing it with different rows raises ``ValueError``.
    """
    spark = store.spark
    load_folder = get_load_folder(store, load_name)
    open_load_path = f"{store.location}/loads/{store.generation}/_open"
    unfinished_load = storage.read_metadata_file(spark, open_load_path)
    if unfinished_load and unfinished_load != load_name:
        raise RuntimeError(
            f"Load {unfinished_load!r} holds keys that it has not appended yet; run it again first"
        )
    _reserve_load_name(spark, load_folder, _compute_fingerprint(pending))

    def get_or_create_ledger(name: str, validate: Callable[[], DataFrame]) -> DataFrame:
        path = f"{load_folder}/ledger/{name}"
        if storage.is_complete(spark, path):
            return spark.read.parquet(path)
        validated_df = validate()
        storage.write_metadata_file(spark, open_load_path, load_name)
        return storage.write_table(validated_df, path)

    stored = store.read().tables()
    students = get_or_create_ledger(
        DIM_STUDENT, partial(_validate_student_lines, pending[DIM_STUDENT], stored)
    )
    ledger = {
        DIM_STUDENT: students,
        FACT_ENROLLMENT: get_or_create_ledger(
            FACT_ENROLLMENT,
            partial(_validate_fact_lines, pending[FACT_ENROLLMENT], stored, students),
        ),
    }

    for name, lines in ledger.items():
        new_rows_df = _exclude_existing_keys(
            lines.filter(_IS_ACCEPTED), stored[name], TABLES[name].key
        )
        write_quarantine = partial(
            storage.write_table,
            lines.filter(f"NOT {_IS_ACCEPTED}"),
            f"{load_folder}/quarantine/{name}",
        )
        run_concurrently(
            spark, [partial(store.append, name, new_rows_df), write_quarantine]
        )
    storage.write_metadata_file(spark, open_load_path, "")
    return union_all(starmap(_select_outcomes, ledger.items()))


def get_load_folder(store: WarehouseStore, load_name: str) -> str:
    """Return the folder that contains a load's ``ledger`` and ``quarantine``."""
    return f"{store.location}/loads/{store.generation}/{load_name}"


def _compute_fingerprint(pending: Mapping[str, DataFrame]) -> str:
    """Fingerprint a load by each table's row count and sum of row hashes, independent of order and partitioning."""
    hashes_df = union_all(
        lines.select(
            F.lit(name).alias("tabla"),
            F.xxhash64(F.to_json(F.struct(*sorted(lines.columns)))).alias("hash"),
        )
        for name, lines in pending.items()
    )
    totals_df = hashes_df.groupBy("tabla").agg(
        F.count("*"), F.sum(F.col("hash").cast("decimal(38,0)"))
    )
    return "\n".join(sorted(" ".join(map(str, row)) for row in totals_df.collect()))


def _reserve_load_name(spark: SparkSession, load_folder: str, fingerprint: str) -> None:
    fingerprint_path = f"{load_folder}/fingerprint"
    if not storage.is_complete(spark, f"{load_folder}/ledger/{DIM_STUDENT}"):
        storage.write_metadata_file(spark, fingerprint_path, fingerprint)
    elif storage.read_metadata_file(spark, fingerprint_path) != fingerprint:
        raise ValueError(
            f"The load in {load_folder} had other lines; give these a name of their own"
        )


def _validate_student_lines(
    lines: DataFrame, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate student rows, accepting the first otherwise valid row for each key not already in the warehouse."""
    validated_df = validate_constraints(
        {DIM_STUDENT: lines}, stored, unique_keys=False
    )[DIM_STUDENT]
    first_lines_df = (
        validated_df.filter(_IS_ACCEPTED)
        .groupBy("id_alumno")
        .agg(F.min("linea").alias("linea"))
    )
    accepted_lines_df = first_lines_df.join(
        stored[DIM_STUDENT], "id_alumno", "left_anti"
    ).selectExpr("linea", "true AS granted")
    outcome = F.expr(
        f"if({_IS_ACCEPTED} AND granted IS NULL, '{PRIMARY_KEY}', {OUTCOME_COLUMN})"
    )
    return (
        validated_df.join(accepted_lines_df, "linea", "left")
        .withColumn(OUTCOME_COLUMN, outcome)
        .drop("granted")
    )


def _validate_fact_lines(
    lines: DataFrame, stored: Mapping[str, DataFrame], students: DataFrame
) -> DataFrame:
    """Validate fact rows and assign surrogate keys to the valid ones in line order, after the highest stored key."""
    student_keys_df = (
        stored[DIM_STUDENT]
        .select("id_alumno")
        .union(students.filter(_IS_ACCEPTED).select("id_alumno"))
    )
    validated_df = validate_constraints(
        {FACT_ENROLLMENT: lines},
        {**stored, DIM_STUDENT: student_keys_df},
        unique_keys=False,
    )[FACT_ENROLLMENT]
    max_key = stored[FACT_ENROLLMENT].selectExpr("coalesce(max(id_hecho), 0)").scalar()
    numbered_df = with_row_numbers(
        validated_df, ["linea"], "id_hecho", restart_on=OUTCOME_COLUMN
    )
    return numbered_df.withColumn(
        "id_hecho", F.when(F.expr(_IS_ACCEPTED), F.col("id_hecho") + max_key)
    )


def _exclude_existing_keys(lines: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is already stored.

    New keys are usually higher than stored ones, so the lower bound prunes most of the table before the anti join.
    """
    candidates_df = stored.filter(F.col(key) >= lines.agg(F.min(key)).scalar())
    return lines.join(candidates_df, key, "left_anti")


def _select_outcomes(name: str, lines: DataFrame) -> DataFrame:
    loaded_key_sql = f"if({_IS_ACCEPTED}, {TABLES[name].key}, NULL) AS loaded_key"
    return lines.selectExpr(
        f"'{name}' AS tabla", "linea", OUTCOME_COLUMN, loaded_key_sql
    )
