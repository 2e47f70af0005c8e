"""Standardization: repair values, impute personal fields, deduplicate, normalize text, fill sentinels.

The order matters. Invalid values are nulled first so that they lower a record's completeness score
during deduplication, and text is normalized last so that only the retained records are processed.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.parsing import (
    count_non_null,
    drop_float_suffix,
    parse_date,
    parse_number,
    parse_non_sentinel_date,
    repair_phone,
)
from termwise.functions.text import normalize_address, normalize_text, fill_unknown
from termwise.operators.dedup import first_per_group
from termwise.operators.frames import union_all
from termwise.operators.imputation import impute_nulls_split_by_skew
from termwise.records import (
    DATE_FIELDS,
    ENROLLMENT_KEY,
    LEVEL_COL,
    NO_DATE,
    NUMBER_FIELDS,
    PERSONAL_FIELDS,
    RAW_FIELDS,
    ROW_COL,
    STUDENT_COL,
    TEXT_FIELDS,
    UNKNOWN_NUMBER,
    get_extra_fields,
    require_raw_fields,
)
from termwise.sources.csv_tables import read_csv, write_csv

log = logging.getLogger(__name__)

_INTEGER_FIELDS = ("edad", "estrato", LEVEL_COL)


@dataclass(frozen=True)
class AgeLimits:
    """Inclusive bounds for a valid student age."""

    youngest: int = 14
    oldest: int = 60


@dataclass(frozen=True)
class StandardizationResult:
    """The output of :func:`export_standardized` and its row counts."""

    rows: DataFrame
    rows_read: int
    rows_kept: int

    @property
    def duplicates_removed(self) -> int:
        return self.rows_read - self.rows_kept


def standardize(
    raw_df: DataFrame,
    age_limits: AgeLimits = AgeLimits(),
    identified_only: bool = False,
) -> DataFrame:
    """Return one clean, typed row per student and level. ``fila`` defines the order of the raw records.

    Columns named ``extra_...`` are treated as additional text fields, and any other column is passed
    through unchanged. The call eagerly scans the student IDs for hot keys and materializes their
    records; everything else is evaluated lazily.
    """
    return fill_sentinels(
        normalize_text_fields(
            deduplicate_enrollments(raw_df, age_limits, identified_only)
        )
    )


def apply_per_student(
    raw_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    age_limits: AgeLimits = AgeLimits(),
) -> DataFrame:
    """Apply ``transform`` to the standardized enrollments that have a student ID.

    ``transform`` must process each student independently. It runs separately on hot and non-hot keys,
    so the non-hot rows stay partitioned by student and are not shuffled again.
    """
    split_dfs = _deduplicate_split_by_skew(raw_df, age_limits, identified_only=True)
    return union_all(
        transform(fill_sentinels(normalize_text_fields(df))) for df in split_dfs
    )


def export_standardized(
    raw_df: DataFrame, output_dir: str, age_limits: AgeLimits = AgeLimits()
) -> StandardizationResult:
    """Standardize ``raw_df`` and overwrite the CSV dataset in ``output_dir`` with the result."""
    standardized_df = standardize(raw_df, age_limits)
    rows_kept = write_csv(standardized_df, output_dir)
    result = StandardizationResult(
        read_csv(raw_df.sparkSession, output_dir, standardized_df.schema),
        raw_df.count(),
        rows_kept,
    )
    log.info(
        "Read %d records, kept %d, removed %d duplicates",
        result.rows_read,
        rows_kept,
        result.duplicates_removed,
    )
    return result


def deduplicate_enrollments(
    raw_df: DataFrame,
    age_limits: AgeLimits = AgeLimits(),
    identified_only: bool = False,
) -> DataFrame:
    """Return the most complete record per enrollment after repair and imputation, keeping the earliest on ties.

    After imputation, all of a student's records have the same personal fields populated, so those fields
    only affect the ranking of records without a student ID. Scoring before imputation therefore selects
    the same records and allows column pruning, so callers that need few columns read and shuffle less.
    """
    return union_all(_deduplicate_split_by_skew(raw_df, age_limits, identified_only))


def _deduplicate_split_by_skew(
    raw_df: DataFrame, age_limits: AgeLimits, identified_only: bool
) -> list[DataFrame]:
    require_raw_fields(raw_df)
    completeness_score = count_non_null(
        name
        for name in (*RAW_FIELDS, *get_extra_fields(raw_df))
        if name not in PERSONAL_FIELDS
    )
    if identified_only:
        raw_df = filter_identified(raw_df)
    else:
        completeness_score += F.when(
            F.isnull(STUDENT_COL), count_non_null(PERSONAL_FIELDS)
        ).otherwise(0)
    scored_df = raw_df.withColumns(build_repair_expressions(age_limits)).withColumn(
        "_score", completeness_score
    )
    split_dfs = impute_nulls_split_by_skew(
        scored_df, STUDENT_COL, ROW_COL, PERSONAL_FIELDS
    )
    return [
        first_per_group(df, ENROLLMENT_KEY, [F.desc("_score"), ROW_COL]).drop("_score")
        for df in split_dfs
    ]


def filter_identified(df: DataFrame) -> DataFrame:
    """Return the records that have a student ID. Records without one cannot be modelled."""
    return df.filter(f"{STUDENT_COL} IS NOT NULL")


def unidentified(df: DataFrame) -> DataFrame:
    return df.filter(f"{STUDENT_COL} IS NULL")


def readings() -> dict[str, Column]:
    """Return parsing expressions keyed by field name. Unparseable values become null."""
    return {
        "telefono": repair_phone("telefono"),
        "mora": drop_float_suffix("mora"),
        **{name: parse_number(name) for name in NUMBER_FIELDS},
        **{name: parse_date(name) for name in DATE_FIELDS},
    }


def build_repair_expressions(age_limits: AgeLimits = AgeLimits()) -> dict[str, Column]:
    """Return the :func:`readings` expressions, also nulling out-of-range age and tuition values."""
    return {
        **readings(),
        "edad": parse_valid_age(age_limits),
        "valor_semestre": parse_valid_tuition(),
    }


def parse_valid_age(age_limits: AgeLimits = AgeLimits()) -> Column:
    """Parse the raw age, returning null unless it is within the limits before any truncation."""
    age = parse_number("edad")
    return F.when(age.between(age_limits.youngest, age_limits.oldest), age)


def parse_valid_tuition() -> Column:
    """Parse the raw tuition, returning null unless it is a positive number."""
    tuition = parse_number("valor_semestre")
    return F.when(tuition > 0, tuition)


def has_dropout_date() -> Column:
    """Return whether a raw record has a valid, non-sentinel dropout date. Never null."""
    return parse_non_sentinel_date("fecha_desercion").isNotNull()


def normalize_text_fields(df: DataFrame) -> DataFrame:
    """Normalize case and accents in every text field, and strip punctuation from all but the address."""
    normalize_exprs = {
        name: normalize_text(name) for name in (*TEXT_FIELDS, *get_extra_fields(df))
    }
    return df.withColumns(
        normalize_exprs | {"direccion": normalize_address("direccion")}
    )


def fill_sentinels(df: DataFrame, fields: Iterable[str] = RAW_FIELDS) -> DataFrame:
    """Replace missing values in the repaired ``fields`` with sentinels. Null student IDs stay null."""
    return df.withColumns(
        {name: _coalesce_with_sentinel(name) for name in fields if name != STUDENT_COL}
    )


def needs_sentinel(field: str) -> Column:
    """Return whether the field is still missing and will be filled by :func:`fill_sentinels`."""
    if field in TEXT_FIELDS:
        return F.expr(f"coalesce({field}, '') = ''")
    return F.lit(False) if field == STUDENT_COL else F.isnull(field)


def _coalesce_with_sentinel(field: str) -> Column:
    if field in TEXT_FIELDS:
        return fill_unknown(field)
    if field in DATE_FIELDS:
        return F.expr(f"coalesce({field}, DATE '{NO_DATE}')")
    if field in _INTEGER_FIELDS:
        return F.expr(f"coalesce(try_cast({field} AS int), {UNKNOWN_NUMBER})")
    return F.expr(f"coalesce({field}, 0D)")
