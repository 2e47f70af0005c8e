"""Date keys (yyyymmdd) and academic terms (year * 10 + half)."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwise.records import NO_DATE_KEY

_MICROS_PER_DAY = 86_400_000_000


def date_to_key(value: date) -> int:
    """Convert a Python date to a yyyymmdd integer key."""
    return value.year * 10_000 + value.month * 100 + value.day


def date_key(date_col: str) -> Column:
    """Convert a date column to a yyyymmdd integer key."""
    return F.expr(
        f"bigint(year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col}))"
    )


def is_valid_date_key(key_col: str) -> Column:
    """Check whether a date key is a valid calendar date other than the sentinel.

    The check uses only arithmetic, so it avoids date parsing and does not raise on a key such as 20230230.
    """
    year = f"({key_col} div 10000)"
    month = f"({key_col} div 100 % 100)"
    day = f"({key_col} % 100)"
    is_leap = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    last_day = f"CASE WHEN {month} = 2 THEN 28 + int({is_leap}) WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    return F.expr(
        f"{key_col} != {NO_DATE_KEY} AND {key_col} >= 10101 AND {key_col} <= 99991231"
        f" AND {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {last_day}"
    )


def date_from_key(key_col: str) -> Column:
    """Convert a date key to a date, or null if the key is invalid or the sentinel."""
    return F.when(
        is_valid_date_key(key_col),
        F.expr(
            f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
        ),
    )


def half_year(key_col: str) -> Column:
    """Return the sequential half-year index of a valid date key, for term arithmetic."""
    return F.when(
        is_valid_date_key(key_col),
        F.expr(f"int({key_col} div 10000 * 2 + int({key_col} % 10000 > 700))"),
    )


def term_code(half_year_col: str) -> Column:
    """Convert a :func:`half_year` index to a term code such as 20242."""
    return F.expr(f"int({half_year_col} div 2 * 10 + {half_year_col} % 2 + 1)")


def format_date_parts(year_col: str, month_col: str, day_col: str) -> Column:
    """Join date part columns with hyphens, zero-padding the month and day to two digits."""
    return F.format_string("%d-%02d-%02d", year_col, month_col, day_col)


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = f"unix_micros({timestamp_col})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
    )
