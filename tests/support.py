"""Helpers shared by the tests: sample data folders, result comparison and row builders."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termwise.model import (
    DIM_CATALOG,
    CATALOG_SCHEMA,
    DIM_DATE,
    FACT_LOOKUPS,
    FACT_ENROLLMENT,
    LOOKUPS,
    DIM_SEMESTER,
    STUDENT_LOOKUPS,
    DIM_STUDENT,
    TABLES,
)
from termwise.records import NO_DATE_KEY, RAW_SCHEMA
from termwise.warehouse import Warehouse


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match in any order.

    Doubles are compared with a tolerance because summation order can vary.
    """
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    names = sorted(
        actual.column_names,
        key=lambda name: (pa.types.is_floating(actual[name].type), name),
    )
    sort_keys = [(name, "ascending") for name in names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in names:
        if not actual[name].equals(expected[name]):
            for index, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _is_equal(actual_value, expected_value), (
                    name,
                    actual.slice(index, 1).to_pylist(),
                    expected_value,
                )


def _is_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    decimal_cols = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    dict_rows = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    unknown_cols = {name for row in dict_rows for name in row} - set(spark_schema.names)
    assert not unknown_cols, f"no such columns: {unknown_cols}"
    typed_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_cols and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in dict_rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(typed_rows, arrow_schema), spark_schema
    )


def create_raw_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of raw enrollment records, numbered by ``fila`` in the order given."""
    return create_df(
        spark,
        f"fila bigint, {RAW_SCHEMA}",
        ({"fila": index, **row} for index, row in enumerate(rows, 1)),
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column(df: DataFrame, name: str, order_by: str = "fila") -> list:
    """Collect the values of column ``name``, sorted by the ``order_by`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def collect_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order_by]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def read_rows(data_dir: str, table: str, order_by: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").sort_by(order_by).to_pylist()


def build_test_warehouse(spark: SparkSession, *enrollments: Mapping) -> Warehouse:
    """Build a warehouse with one fact and one student version per enrollment.

    Enrollments use lookup labels instead of surrogate keys. Each may set ``student``, ``level``, ``dropped``,
    any lookup's label, ``edad`` and any fact column.
    """
    audit_fields = {
        "id_fecha_creacion": 20260101,
        "id_fecha_actualizacion": 20260101,
        "activo": True,
    }
    key_by_label, students, facts = {}, [], []
    for row_id, enrollment in enumerate(enrollments, 1):
        enrollment = dict(enrollment)
        lookup_keys = {
            f"id_{name}": key_by_label.setdefault(
                (name, enrollment.pop(name, "x")), len(key_by_label) + 1
            )
            for name in LOOKUPS
        }
        student = {
            "numero_identificacion": enrollment.pop("student", str(row_id)),
            "edad": enrollment.pop("edad", 20),
        }
        student |= {f"id_{name}": lookup_keys[f"id_{name}"] for name in STUDENT_LOOKUPS}
        students.append({"id_alumno": row_id, **student, **audit_fields})
        facts.append(
            {
                "id_hecho": row_id,
                "id_alumno": row_id,
                "id_semestre": enrollment.pop("level", 1),
                "id_fecha_inicio_semestre": 20200201,
                "id_fecha_desercion": (
                    20200301 if enrollment.pop("dropped", False) else NO_DATE_KEY
                ),
                **{f"id_{name}": lookup_keys[f"id_{name}"] for name in FACT_LOOKUPS},
                **audit_fields,
                **enrollment,
            }
        )
    levels = {fact["id_semestre"] for fact in facts}
    date_keys = {
        value
        for fact in facts
        for name, value in fact.items()
        if name.startswith("id_fecha_") and value
    }
    rows_by_table = {
        DIM_DATE: [
            (key, key // 10000, key // 100 % 100, key % 100) for key in date_keys
        ],
        DIM_SEMESTER: [
            {"id_semestre": level, "semestre": level, "valor": 100, **audit_fields}
            for level in levels
        ],
        DIM_STUDENT: students,
        FACT_ENROLLMENT: facts,
    }
    catalog_df = create_df(
        spark,
        CATALOG_SCHEMA,
        [(key, name, label) for (name, label), key in key_by_label.items()],
    )
    table_dfs = {
        name: create_df(spark, TABLES[name].schema, rows)
        for name, rows in rows_by_table.items()
    }
    return Warehouse.of({DIM_CATALOG: catalog_df, **table_dfs})


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the total shuffle records and bytes written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )
