"""Column profiling and label correction suggestions for raw fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.parsing import is_number, parse_date
from termwise.functions.text import clean_label
from termwise.model import TEXT_LOOKUPS
from termwise.operators.frames import label_rows, union_all
from termwise.operators.joins import broadcast_if_small
from termwise.records import STRING_FIELDS


def profile_columns(
    raw_df: DataFrame, fields: Sequence[str] = STRING_FIELDS
) -> DataFrame:
    """Profile each string field: null, distinct, numeric and date counts, most frequent value and inferred type.

    Values are pre-aggregated so that each distinct value is parsed only once.
    """
    value_counts = (
        raw_df.unpivot([], list(fields), "field", "value")
        .groupBy("field", "value")
        .agg(F.count("*").alias("cells"))
    )
    value_counts = union_all(
        [value_counts, label_rows(raw_df.sparkSession, "field", fields)]
    )

    def count_matching(condition: Column, alias: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("cells"))), F.lit(0)).alias(
            alias
        )

    profile = value_counts.groupBy("field").agg(
        count_matching(F.isnull("value"), "null_cells"),
        count_matching(F.isnotnull("value"), "filled"),
        count_matching(is_number("value"), "numbers"),
        count_matching(parse_date("value").isNotNull(), "dates"),
        F.expr("count(value) AS distinct_values"),
        F.expr("max(length(value)) AS max_length"),
        F.expr(
            "min(struct(-cells AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    return profile.selectExpr(
        "field",
        "null_cells",
        "distinct_values",
        "numbers",
        "dates",
        "max_length",
        "top.value AS top_value",
        "-top.rarity AS top_count",
        "CASE filled WHEN 0 THEN 'empty' WHEN numbers THEN 'number' WHEN dates THEN 'date' ELSE 'text' END"
        " AS inferred_type",
    )


def count_labels(
    raw_df: DataFrame, fields: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count ``records`` per field (``catalogo``) and cleaned ``label``, pre-aggregating to clean each raw label once."""
    raw_label_counts = (
        raw_df.unpivot(list(group_cols), list(fields), "catalogo", "label")
        .groupBy(*group_cols, "catalogo", "label")
        .count()
    )
    return raw_label_counts.groupBy(
        *group_cols, "catalogo", clean_label("label").alias("label")
    ).agg(F.sum("count").alias("records"))


def find_label_corrections(
    raw_df: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each cleaned label missing from ``catalog``, with its closest match within ``max_edits`` edits.

    Each distinct label is compared only with labels from the same lookup table (a few dozen) whose
    length differs by at most ``max_edits``.
    """
    labels = count_labels(raw_df, TEXT_LOOKUPS).withColumn("length", F.length("label"))
    length_range_sql = f"explode(sequence(length(etiqueta) - {max_edits}, length(etiqueta) + {max_edits})) AS length"
    candidates = broadcast_if_small(catalog).selectExpr(
        "catalogo", "etiqueta", length_range_sql
    )
    best_matches = (
        labels.join(candidates, ["catalogo", "length"], "left")
        .withColumn(
            "distance",
            F.when(
                F.isnotnull("etiqueta"), F.levenshtein("label", "etiqueta", max_edits)
            ),
        )
        .groupBy("catalogo", "label", "records")
        .agg(
            F.expr(
                "min(struct(distance, etiqueta)) FILTER (WHERE distance >= 0) AS best"
            )
        )
    )
    unknown_labels = best_matches.filter("best IS NULL OR best.distance > 0")
    return unknown_labels.selectExpr(
        "catalogo", "label", "records", "best.etiqueta AS suggestion", "best.distance"
    )
