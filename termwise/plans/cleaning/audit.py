"""Per-field data quality metrics for standardization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.operators.frames import union_all
from termwise.plans.cleaning.standardize import (
    AgeLimits,
    needs_sentinel,
    readings,
    deduplicate_enrollments,
    parse_valid_age,
    parse_valid_tuition,
    normalize_text_fields,
)
from termwise.records import PERSONAL_FIELDS, RAW_FIELDS, STUDENT_COL


def audit_cleaning(raw_df: DataFrame, age_limits: AgeLimits = AgeLimits()) -> DataFrame:
    """Count the null, unparseable, out-of-range, imputed and defaulted values in each raw field.

    An unparseable dropout date is treated as "did not drop out", so such data loss is visible only
    in these counts. Defaults are counted on the deduplicated rows and the other metrics on all rows.
    """
    counts_df = union_all(
        [
            _count_usable_cells(raw_df, age_limits),
            _count_imputed_cells(raw_df),
            _count_defaults(raw_df, age_limits),
        ]
    )
    metric_cols = set(counts_df.columns)
    totals_df = counts_df.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in counts_df.columns)
    )

    def build_metrics_sql(field: str) -> str:
        present = f"present_{field}"
        readable = (
            f"readable_{field}" if f"readable_{field}" in metric_cols else present
        )
        valid = f"valid_{field}" if f"valid_{field}" in metric_cols else readable
        imputed = f"imputed_{field}" if field in PERSONAL_FIELDS else "0L"
        return (
            f"struct('{field}' AS field, rows_read - {present} AS null_cells, {present} - {readable} AS unreadable,"
            f" {readable} - {valid} AS out_of_range, {imputed} AS imputed, defaulted_{field} AS defaulted)"
        )

    return totals_df.selectExpr(
        f"inline(array({', '.join(map(build_metrics_sql, RAW_FIELDS))}))",
        "rows_read",
        "rows_kept",
        "rows_read - rows_kept AS duplicates_removed",
    )


def _count_usable_cells(raw_df: DataFrame, age_limits: AgeLimits) -> DataFrame:
    return raw_df.agg(
        F.expr("count(*) AS rows_read"),
        *(F.expr(f"count({name}) AS present_{name}") for name in RAW_FIELDS),
        *(
            F.count(value).alias(f"readable_{name}")
            for name, value in readings().items()
        ),
        F.count(parse_valid_age(age_limits)).alias("valid_edad"),
        F.count(parse_valid_tuition()).alias("valid_valor_semestre"),
    )


def _count_imputed_cells(raw_df: DataFrame) -> DataFrame:
    """Count imputed values per field. Any non-null value fills all of a student's nulls, so no sort is needed."""
    parsed_df = raw_df.filter(f"{STUDENT_COL} IS NOT NULL").withColumns(readings())
    student_counts_df = parsed_df.groupBy(STUDENT_COL).agg(
        F.expr("count(*) AS records"),
        *(F.expr(f"count({name}) AS {name}") for name in PERSONAL_FIELDS),
    )
    return student_counts_df.selectExpr(
        *(
            f"sum(if({name} > 0, records - {name}, 0)) AS imputed_{name}"
            for name in PERSONAL_FIELDS
        )
    )


def _count_defaults(raw_df: DataFrame, age_limits: AgeLimits) -> DataFrame:
    return normalize_text_fields(deduplicate_enrollments(raw_df, age_limits)).agg(
        F.expr("count(*) AS rows_kept"),
        *(
            F.count_if(needs_sentinel(name)).alias(f"defaulted_{name}")
            for name in RAW_FIELDS
        ),
    )
