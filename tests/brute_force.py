"""Naive pure-Python reference implementation of the cleaning and modelling rules, used to verify the Spark results."""

import math
import re
import unicodedata
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from termwise.records import (
    DATE_FIELDS,
    NO_DATE,
    NUMBER_FIELDS,
    PERSONAL_FIELDS,
    RAW_FIELDS,
    TEXT_FIELDS,
)


def fold(text: str | None, keep_punctuation: bool = False) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.strip().lower())
    unaccented = [char for char in decomposed if unicodedata.category(char) != "Mn"]
    return "".join(
        char
        for char in unaccented
        if keep_punctuation or char.isspace() or (char.isascii() and char.isalnum())
    )


def number(cell: str | None) -> float | None:
    return (
        float(cell) if cell and re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", cell) else None
    )


def parse_integer(cell: str | None, bits: int) -> int | None:
    if number(cell) is None or Decimal(cell) != int(Decimal(cell)):
        return None
    return (
        int(Decimal(cell))
        if -(2 ** (bits - 1)) <= Decimal(cell) < 2 ** (bits - 1)
        else None
    )


def day(cell: str | None) -> date | None:
    date_match = re.match(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?: |\Z)", cell or "")
    try:
        return date_match and date(*map(int, date_match.groups()))
    except ValueError:
        return None


def with_typed_keys(record: dict) -> dict:
    bit_widths = {"identificacion": 64, "semestre": 32}
    return record | {
        name: parse_integer(record[name], bits) for name, bits in bit_widths.items()
    }


def standardize(records: list[dict]) -> list[dict]:
    """Clean and deduplicate records, preserving input order and any fields beyond the raw ones."""
    rows = [_repair_record(record) for record in records]
    rows_by_student = defaultdict(list)
    for row in rows:
        if row["identificacion"] is not None:
            rows_by_student[row["identificacion"]].append(row)
    for student_rows in rows_by_student.values():
        for field in PERSONAL_FIELDS:
            fill_value = next(
                (row[field] for row in student_rows if row[field] is not None), None
            )
            for row in student_rows:
                fill_value = row[field] = (
                    fill_value if row[field] is None else row[field]
                )

    best_by_key = {}
    for index, row in enumerate(rows):
        key = (row["identificacion"], row["semestre"])
        rank = (sum(row[field] is None for field in RAW_FIELDS), index)
        best_by_key[key] = min(best_by_key.get(key, rank), rank)
    return [
        _finalize_row(rows[index])
        for index in sorted(index for _, index in best_by_key.values())
    ]


def with_debt_and_loss(standardized: list[dict]) -> list[dict]:
    """Add ``debt`` and ``loss`` to the rows that have a student ID and return them sorted by student and level."""
    rows_with_id = (row for row in standardized if row["identificacion"] is not None)
    balances, result = defaultdict(float), []
    for row in sorted(
        rows_with_id, key=lambda row: (row["identificacion"], row["semestre"])
    ):
        student_id = row["identificacion"]
        tuition = row["valor_semestre"]
        balances[student_id] = (
            balances[student_id] + tuition if row["mora"] in ("true", "1") else 0.0
        )
        remaining_terms = (
            10 - row["semestre"] if row["fecha_desercion"] != NO_DATE else 0
        )
        loss = 0.0
        for term_offset in range(remaining_terms):
            loss += tuition * 1.05 ** (term_offset + 1)
        result.append(
            row
            | {
                "debt": round(balances[student_id] * 100) / 100,
                "loss": round(loss * 100) / 100,
            }
        )
    return result


def round_half_up(value: float, places: int) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def _repair_record(record: dict) -> dict:
    row = record | {field: number(record[field]) for field in NUMBER_FIELDS}
    row |= {field: day(record[field]) for field in DATE_FIELDS}
    row |= {
        field: record[field] and record[field].removesuffix(".0")
        for field in ("telefono", "mora")
    }
    checks = {
        "telefono": row["telefono"] != "nan",
        "edad": 14 <= (row["edad"] or 0) <= 60,
        "valor_semestre": (row["valor_semestre"] or 0) > 0,
    }
    return row | {field: None for field, is_valid in checks.items() if not is_valid}


def _finalize_row(row: dict) -> dict:
    row = row | {
        field: fold(row[field], field == "direccion") or "sin definir"
        for field in TEXT_FIELDS
    }
    row |= {field: row[field] or NO_DATE for field in DATE_FIELDS}
    row |= {field: row[field] or 0.0 for field in ("valor_semestre", "promedio")}
    for field in ("edad", "estrato", "semestre"):
        fits_int32 = row[field] is not None and -(2**31) - 1 < row[field] < 2**31
        row[field] = math.trunc(row[field]) if fits_int32 else -1
    return row
