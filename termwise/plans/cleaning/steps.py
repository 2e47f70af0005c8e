"""Individual standardization steps. Each keeps every raw record so its effect can be inspected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.parsing import count_non_null, parse_flag
from termwise.operators.imputation import impute_nulls
from termwise.operators.numbering import with_row_numbers
from termwise.operators.skew import with_group_aggregates
from termwise.plans.cleaning.standardize import (
    AgeLimits,
    build_repair_expressions,
    normalize_text_fields,
    fill_sentinels,
)
from termwise.records import (
    DATE_FIELDS,
    ENROLLMENT_KEY,
    LEVEL_COL,
    NUMBER_FIELDS,
    PERSONAL_FIELDS,
    RAW_FIELDS,
    ROW_COL,
    STUDENT_COL,
    TEXT_FIELDS,
)
from termwise.sources.csv_tables import read_csv, write_csv

# Spark pads part numbers in file names to five digits, so more files would not sort correctly by name.
_MAX_SORTED_FILES = 100_000


def repair_values(raw_df: DataFrame, age_limits: AgeLimits = AgeLimits()) -> DataFrame:
    """Parse each record's phone number, numeric fields, arrears flag and dates, with sentinels for invalid values."""
    repaired_df = raw_df.withColumns(
        {**build_repair_expressions(age_limits), "mora": parse_flag("mora")}
    )
    typed_df = fill_sentinels(repaired_df, (LEVEL_COL, *NUMBER_FIELDS, *DATE_FIELDS))
    return typed_df.select(
        ROW_COL,
        "telefono",
        "edad",
        "estrato",
        LEVEL_COL,
        "valor_semestre",
        "promedio",
        "mora",
        *DATE_FIELDS,
    )


def clean_text(raw_df: DataFrame) -> DataFrame:
    """Normalize each record's text fields to the warehouse format."""
    return fill_sentinels(normalize_text_fields(raw_df), TEXT_FIELDS).select(
        ROW_COL, *TEXT_FIELDS
    )


def impute_personal_fields(raw_df: DataFrame) -> DataFrame:
    """Impute each record's personal fields from the student's other records and count the filled values."""
    non_null_count = count_non_null(PERSONAL_FIELDS)
    personal_df = raw_df.select(
        ROW_COL, STUDENT_COL, *PERSONAL_FIELDS, non_null_count.alias("present_before")
    )
    imputed_df = impute_nulls(personal_df, STUDENT_COL, ROW_COL, PERSONAL_FIELDS)
    return imputed_df.withColumn(
        "filled_cells", non_null_count - F.col("present_before")
    ).drop("present_before")


def trace_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return each record's completeness score and the row number of its enrollment's most complete record."""
    scored_df = raw_df.select(
        ROW_COL, *ENROLLMENT_KEY, count_non_null(RAW_FIELDS).alias("score")
    )
    aggregates = {
        "kept_fila": F.expr(f"min_by({ROW_COL}, struct(-score, {ROW_COL}))"),
        "group_rows": F.count("*"),
    }
    annotated_df = with_group_aggregates(scored_df, ENROLLMENT_KEY, aggregates)
    return annotated_df.selectExpr(
        ROW_COL,
        *ENROLLMENT_KEY,
        "score",
        "kept_fila",
        f"{ROW_COL} = kept_fila AS kept",
        "group_rows",
    )


def export_sorted_records(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write all records as CSV sorted by student, level and descending completeness, then read them back.

    ``position`` is the global row number. Reading the files in name order yields the records in that order.
    """
    order_by = [
        F.asc_nulls_last(STUDENT_COL),
        F.asc_nulls_last(LEVEL_COL),
        F.desc("score"),
        ROW_COL,
    ]
    scored_df = raw_df.select(
        ROW_COL, *RAW_FIELDS, count_non_null(RAW_FIELDS).alias("score")
    )
    numbered_df = with_row_numbers(
        scored_df, order_by, "position", keep_sorted=True
    ).select("position", ROW_COL, *RAW_FIELDS)
    if numbered_df.rdd.getNumPartitions() > _MAX_SORTED_FILES:
        numbered_df = numbered_df.repartitionByRange(
            _MAX_SORTED_FILES, "position"
        ).sortWithinPartitions("position")
    write_csv(numbered_df, output_dir)
    return read_csv(raw_df.sparkSession, output_dir, numbered_df.schema)
