"""Exact distinct counts over multiple grouping sets."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.session import get_shuffle_partitions


def count_entities(
    df: DataFrame,
    entity_col: str,
    flag_col: str,
    grouping_sets: Sequence[Collection[str]],
) -> DataFrame:
    """Count distinct entities, and those with a flagged row, per group in each grouping set.

    The result contains ``grouping`` (the index into ``grouping_sets``), every grouping column (null
    when it is not in the set), ``entities`` and ``flagged``.

    ``GROUPING SETS`` with ``count(DISTINCT)`` would shuffle one copy of the input per set. Instead,
    rows are expanded after partitioning by entity and aggregated within each partition. The input
    is pre-aggregated to one row per entity and distinct combination of values.
    """
    group_cols = list(
        dict.fromkeys(name for grouping_set in grouping_sets for name in grouping_set)
    )
    any_flag = F.max(flag_col).alias(flag_col)
    combinations_df = df.groupBy(entity_col, *group_cols).agg(any_flag)
    expanded_df = combinations_df.repartition(
        get_shuffle_partitions(df.sparkSession), entity_col
    ).selectExpr("*", f"explode(sequence(0, {len(grouping_sets) - 1})) AS grouping")

    def build_mask_sql(name: str) -> str:
        set_indices = ", ".join(
            str(index)
            for index, grouping_set in enumerate(grouping_sets)
            if name in grouping_set
        )
        return f"if(grouping IN ({set_indices}), {name}, NULL) AS {name}"

    return (
        expanded_df.selectExpr(
            entity_col, flag_col, "grouping", *map(build_mask_sql, group_cols)
        )
        .groupBy(entity_col, "grouping", *group_cols)
        .agg(any_flag)
        .groupBy("grouping", *group_cols)
        .agg(F.count("*").alias("entities"), F.count_if(flag_col).alias("flagged"))
    )
