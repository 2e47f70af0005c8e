"""Detection of runs of consecutive rows with the same state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_run_numbers(
    df: DataFrame, key: str, order_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Add ``run``, which starts at 1 per key and increments when ``state_cols`` change, and ``is_last``.

    All rows of a key are processed by one task, so first reduce them to one row per ``order_col`` value.
    """
    window = Window.partitionBy(key).orderBy(order_col)
    state = F.struct(*state_cols)
    flag_exprs = {
        "_changed": ~state.eqNullSafe(F.lag(state).over(window)),
        "is_last": F.lead(order_col).over(window).isNull(),
    }
    return (
        df.withColumns(flag_exprs)
        .withColumn("run", F.count_if("_changed").over(window))
        .drop("_changed")
    )
