"""Conflicts between raw records that standardization would silently resolve."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.parsing import parse_number, parse_non_sentinel_date
from termwise.operators.frames import unpivot_columns
from termwise.operators.joins import broadcast_if_few_keys
from termwise.plans.cleaning.standardize import has_dropout_date
from termwise.records import ENROLLMENT_KEY, LEVEL_COL, STUDENT_COL
from termwise.sources.storage import materialize


def find_conflicting_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return enrollments whose duplicate records differ in tuition, grade or dropout status.

    Conflicts are detected by comparing min and max, which keeps the aggregation state per enrollment small.
    They are materialized eagerly, and ``raw_df`` is rescanned to count distinct values for those keys only.
    """
    keys = list(ENROLLMENT_KEY)
    numeric_columns = {
        "tuition": parse_number("valor_semestre"),
        "grade": parse_number("promedio"),
    }
    parsed_df = raw_df.dropna(subset=keys).withColumns(
        {**numeric_columns, "dropped": has_dropout_date()}
    )
    enrollment_stats = parsed_df.groupBy(keys).agg(
        F.expr("count(*) AS group_rows"),
        F.expr("count_if(dropped) AS dropout_rows"),
        *(
            F.expr(f"{agg_func}({name}) AS {agg_func}_{name}")
            for name in numeric_columns
            for agg_func in ("min", "max")
        ),
    )
    has_conflict = "min_tuition < max_tuition OR min_grade < max_grade OR (dropout_rows > 0 AND dropout_rows < group_rows)"
    conflicts = materialize(enrollment_stats.filter(has_conflict), "conflicts")

    conflicting_records = raw_df.join(
        broadcast_if_few_keys(conflicts.select(keys)), keys, "left_semi"
    )
    distinct_values = conflicting_records.select(
        *keys, unpivot_columns(numeric_columns, "field", "value")
    ).distinct()
    distinct_counts = distinct_values.groupBy(keys).agg(
        *(
            F.expr(f"count(value) FILTER (WHERE field = '{name}') AS {name}s")
            for name in numeric_columns
        )
    )
    return conflicts.join(distinct_counts, keys).select(
        *keys,
        "group_rows",
        "tuitions",
        "grades",
        "dropout_rows",
        "min_tuition",
        "max_tuition",
    )


def find_shared_id_numbers(raw_df: DataFrame) -> DataFrame:
    """Return ID numbers with multiple birth dates, and how many of their records deduplication drops."""
    records = raw_df.dropna(subset=[STUDENT_COL]).select(
        STUDENT_COL,
        LEVEL_COL,
        parse_non_sentinel_date("fecha_nacimiento").alias("birth"),
    )
    counts = records.groupingSets(
        [[STUDENT_COL, "birth"], [STUDENT_COL, LEVEL_COL]],
        STUDENT_COL,
        "birth",
        LEVEL_COL,
    ).agg(F.expr("count(*) AS rows"), F.expr("grouping(birth) = 1 AS per_level"))
    id_stats = counts.groupBy(STUDENT_COL).agg(
        F.expr("count(birth) AS birth_dates"),
        F.expr(
            "min(struct(-rows AS rarity, birth, rows)) FILTER (WHERE birth IS NOT NULL) AS main"
        ),
        F.expr("sum(rows) FILTER (WHERE birth IS NOT NULL) AS dated"),
        F.expr("sum(rows) FILTER (WHERE per_level) AS records"),
        F.expr("count_if(per_level) AS levels"),
    )
    return id_stats.filter("birth_dates > 1").selectExpr(
        STUDENT_COL,
        "birth_dates",
        "main.birth AS main_birth_date",
        "dated - main.rows AS other_rows",
        "records",
        "records - levels AS lost_to_dedup",
    )
