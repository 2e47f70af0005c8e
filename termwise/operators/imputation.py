"""Null imputation by forward and backward fill within each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.operators.frames import union_all
from termwise.operators.numbering import RANGE_COLUMN, with_quantile_ranges
from termwise.operators.skew import find_hot_keys
from termwise.session import get_shuffle_partitions
from termwise.sources.storage import materialize

# Ranges are hash-partitioned, so several small ranges per partition reduce skew from collisions.
_RANGES_PER_PARTITION = 8
_MAX_RANGES = 50_000


def impute_nulls(
    df: DataFrame, key: str, order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``columns`` within each key, then backward-fill any that remain.

    ``order_col`` must be unique and numeric. Rows with a null key are neither filled nor used to fill others.
    """
    return union_all(impute_nulls_split_by_skew(df, key, order_col, columns))


def impute_nulls_split_by_skew(
    df: DataFrame, key: str, order_col: str, columns: Sequence[str]
) -> list[DataFrame]:
    """:func:`fill_gaps` as one or two frames that share no key: ordinary keys, and hot ones if any.

    The ordinary part is left partitioned by ``key``, so further per-key work that is applied
    before the parts are united needs no second shuffle. The hot rows are read several times, so
    they are stored first and ``rows`` is scanned in full only twice.
    """
    is_hot = find_hot_keys(df, key)
    if is_hot is None:
        return [_impute_by_key(df, key, order_col, columns)]
    return [
        _impute_by_key(df.filter(~is_hot), key, order_col, columns),
        _impute_by_range(
            materialize(df.filter(is_hot), "hot-rows"), key, order_col, columns
        ),
    ]


def _impute_by_key(
    df: DataFrame, key: str, order_col: str, columns: Sequence[str]
) -> DataFrame:
    # Only leading nulls remain after a forward fill, so the backward fill is the key's first non-null
    # value. A window frame from the current row to the end would be equivalent but take quadratic time.
    window = f"PARTITION BY {key} ORDER BY {order_col}"
    fill_exprs = {
        name: _coalesce_if_keyed(
            name,
            key,
            _last_non_null_sql(name, window),
            _first_non_null_sql(name, window),
        )
        for name in columns
    }
    return df.repartition(key).withColumns(fill_exprs)


def _impute_by_range(
    df: DataFrame, key: str, order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Impute ranges of ``order_col`` in parallel, exchanging only one summary row per key and range."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    ranged_df = with_quantile_ranges(
        df, order_col, min(_RANGES_PER_PARTITION * num_partitions, _MAX_RANGES)
    )
    boundary_values_df = ranged_df.groupBy(key, RANGE_COLUMN).agg(
        *(
            F.expr(
                f"{agg_func}({name}, if({name} IS NULL, NULL, {order_col})) AS _{boundary}_{name}"
            )
            for name in columns
            for boundary, agg_func in (("first", "min_by"), ("last", "max_by"))
        )
    )
    key_window = f"PARTITION BY {key} ORDER BY {RANGE_COLUMN}"
    fallback_df = boundary_values_df.selectExpr(
        key,
        RANGE_COLUMN,
        *(
            f"coalesce({_last_non_null_sql(f'_last_{name}', key_window, '1 PRECEDING')}, {_first_non_null_sql(f'_first_{name}', key_window)})"
            f" AS _inherited_{name}"
            for name in columns
        ),
    )
    range_window = f"PARTITION BY {key}, {RANGE_COLUMN} ORDER BY {order_col}"
    fill_exprs = {
        name: _coalesce_if_keyed(
            name, key, _last_non_null_sql(name, range_window), f"_inherited_{name}"
        )
        for name in columns
    }
    repartitioned_df = ranged_df.repartition(num_partitions, key, RANGE_COLUMN)
    return (
        repartitioned_df.join(fallback_df, [key, RANGE_COLUMN], "left")
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def _coalesce_if_keyed(
    col_name: str, key: str, preferred_sql: str, fallback_sql: str
) -> Column:
    return F.expr(
        f"if({key} IS NULL, {col_name}, coalesce({preferred_sql}, {fallback_sql}))"
    )


def _last_non_null_sql(
    col_name: str, window: str, frame_end: str = "CURRENT ROW"
) -> str:
    return f"last({col_name}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def _first_non_null_sql(col_name: str, window: str) -> str:
    return f"first({col_name}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
