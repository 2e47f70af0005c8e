"""Strict parsers for raw string columns. Unparseable values return null instead of raising."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwise.records import KEY_TYPES, NULL_MARKERS, NO_DATE

_NUMBER_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *-?[0-9]+(?:\.0+)? *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: |\z)"

# Values that mean "in arrears". Everything else, including "si", counts as paid.
_TRUE_PATTERN = r"\A *(?i:true|1|1\.0) *\z"


def nullify_missing_markers(col_name: str) -> Column:
    """Replace empty strings and exact matches of a null marker, such as ``N/A``, with null."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return F.expr(f"if({col_name} IN ({markers}), NULL, {col_name})")


def is_number(col_name: str) -> Column:
    """Check whether the value is a plain decimal number such as ``-4.5``, ignoring surrounding spaces."""
    return F.expr(f"{col_name} RLIKE r'{_NUMBER_PATTERN}'")


def parse_number(col_name: str) -> Column:
    """Parse the value as a double. Values with decimal commas, exponents or currency symbols return null."""
    return F.expr(
        f"if({col_name} RLIKE r'{_NUMBER_PATTERN}', try_cast({col_name} AS double), NULL)"
    )


def parse_integer(col_name: str, integer_type: str) -> Column:
    """Parse a whole number that fits ``integer_type``. Accepts ``3.0`` as 3, without a lossy cast through double."""
    digits = f"substring_index({col_name}, '.', 1)"
    return F.expr(
        f"if({col_name} RLIKE r'{_INTEGER_PATTERN}', try_cast({digits} AS {integer_type}), NULL)"
    )


def parse_key_columns() -> dict[str, Column]:
    """Return expressions that parse the student number and level key columns as integers."""
    return {
        col_name: parse_integer(col_name, integer_type)
        for col_name, integer_type in KEY_TYPES.items()
    }


def parse_date(col_name: str) -> Column:
    """Parse a valid yyyy-MM-dd date, optionally followed by a space and any suffix, such as a time."""
    return F.expr(
        f"if({col_name} RLIKE r'{_DATE_PATTERN}', try_cast(substr({col_name}, 1, 10) AS date), NULL)"
    )


def parse_non_sentinel_date(col_name: str) -> Column:
    """Parse a date like :func:`parse_date`, but also return null for the missing-date sentinel."""
    return F.when(
        F.expr(f"NOT startswith({col_name}, '{NO_DATE}')"), parse_date(col_name)
    )


def parse_flag(col_name: str) -> Column:
    """Parse the value as a boolean, ignoring case and surrounding spaces. Null is treated as false."""
    return F.expr(f"coalesce({col_name} RLIKE r'{_TRUE_PATTERN}', false)")


def drop_float_suffix(col_name: str) -> Column:
    """Remove the ``.0`` suffix that spreadsheets append to digit strings inferred as numeric."""
    return F.expr(
        f"if(endswith({col_name}, '.0'), substr({col_name}, 1, length({col_name}) - 2), {col_name})"
    )


def repair_phone(col_name: str) -> Column:
    """Repair a phone number that was coerced to float: strip ``.0`` and convert ``nan`` to null."""
    return F.nullif(drop_float_suffix(col_name), F.lit("nan"))


def count_non_null(col_names: Iterable[str]) -> Column:
    """Count the non-null values across the given columns in each row."""
    # Doubles are exact for these counts and avoid the overflow check on every integer addition.
    return F.expr(
        " + ".join(f"double({col_name} IS NOT NULL)" for col_name in col_names)
    ).cast("int")
