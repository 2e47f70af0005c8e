"""Decoder for the first sheet of an XLSX file (ECMA-376), for which Spark has no built-in reader.

This module runs on executors and imports nothing else from the package, so it can be serialized to
executors that do not have the package installed.
"""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa

# IDs of the built-in date number formats, including the East Asian ones.
_DATE_FORMAT_IDS = frozenset([*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)])
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

_ROWS_PER_BATCH = 10_000

# Exceptions raised while parsing a truncated, encrypted or otherwise corrupt file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_batches(
    batches: Iterator[pa.RecordBatch], fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode batches of (key, content) into rows of (key, problem, sheet_row, *fields).

    Each file produces a status row with a null ``sheet_row``, whose ``problem`` holds the error
    message, if any. A readable file's records follow that row; a corrupt file produces no records.
    """
    for batch in batches:
        schema = pa.schema(
            [batch.schema.field(0), ("problem", pa.string()), ("sheet_row", pa.int32())]
            + [(name, pa.string()) for name in fields]
        )
        for key, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            # Corruption may only surface at the end of a sheet, so buffer all of its rows before
            # yielding. XLSX allows about a million rows, so they are buffered as compact Arrow batches.
            try:
                rows = (
                    (key, None, *record)
                    for record in _Workbook(content.as_py() or b"").records(fields)
                )
                error_message, record_batches = None, [
                    _to_record_batch(chunk, schema)
                    for chunk in batched(rows, _ROWS_PER_BATCH)
                ]
            except _CORRUPT_FILE_ERRORS as error:
                error_message, record_batches = f"{type(error).__name__}: {error}", []
            yield _to_record_batch(
                [(key, error_message, None, *[None] * len(fields))], schema
            )
            yield from record_batches


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        root = self._parse(workbook_part)
        relationships = self._links(workbook_part)
        self._namespace = root.tag.removesuffix("workbook")
        first_sheet = {
            name.rpartition("}")[2]: value
            for name, value in root.findall("{*}sheets/{*}sheet")[0].items()
        }
        self._sheet = relationships[first_sheet["id"]]
        uses_1904_epoch = any(
            entry.get("date1904") in ("1", "true")
            for entry in root.findall("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
        shared_strings = (
            self._stream(relationships["sharedStrings"], "si")
            if "sharedStrings" in relationships
            else ()
        )
        self._strings = [self._text(item) for item in shared_strings]
        self._date_styles = (
            _date_styles(self._parse(relationships["styles"]))
            if "styles" in relationships
            else set()
        )

    def records(self, fields: Sequence[str]) -> Iterator[tuple]:
        """Yield (row number, *values) for each non-empty row below the header."""
        field_columns = [None] * len(fields)
        row_number = 0
        for row in self._stream(self._sheet, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells = dict(self._cells(row))
            if row_number == 1:
                column_by_header = {
                    _normalize_header(text): column
                    for column, text in reversed(cells.items())
                    if text
                }
                field_columns = [
                    column_by_header.get(_normalize_header(name)) for name in fields
                ]
            elif cells:
                yield row_number, *map(cells.get, field_columns)

    def _cells(self, row: ElementTree.Element) -> Iterator[tuple[int, str | None]]:
        """Yield (column number, value) for each non-empty cell. Error cells have the value ``None``."""
        column = 0
        for cell in row:
            cell_ref, kind = cell.get("r"), cell.get("t", "n")
            column = (
                _parse_column_number(cell_ref.rstrip("0123456789"))
                if cell_ref
                else column + 1
            )
            if raw_value := self._stored(cell, kind):
                yield column, self._shown(raw_value, kind, cell.get("s", "0"))

    def _stored(self, cell: ElementTree.Element, kind: str) -> str | None:
        if kind == "inlineStr":
            return "".join(map(self._text, cell.findall(self._namespace + "is")))
        value = cell.findtext(self._namespace + "v")
        return self._strings[int(value)] if value and kind == "s" else value

    def _shown(self, raw_value: str, kind: str, style_id: str) -> str | None:
        match kind:
            case "e":
                return None
            case "b":
                return str(raw_value in ("1", "true"))
            case "d":
                return raw_value.partition("T")[0]
            case "n" if style_id in self._date_styles:
                return self._day(raw_value)
        return raw_value

    def _day(self, serial: str) -> str:
        try:
            return (
                self._day_zero + timedelta(days=math.floor(float(serial)))
            ).isoformat()
        except (OverflowError, ValueError):
            return serial

    def _text(self, item: ElementTree.Element) -> str:
        """Extract plain or rich text, excluding phonetic guides."""
        runs = [item, *item.findall(self._namespace + "r")]
        text = "".join(run.findtext(self._namespace + "t", "") for run in runs)
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        relationships = {}
        archive_paths = set(self._archive.namelist())
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            if target in archive_paths:
                relationships[rel.attrib["Id"]] = relationships[
                    rel.attrib["Type"].rpartition("/")[2]
                ] = target
        return relationships

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, name: str) -> Iterator[ElementTree.Element]:
        tag = self._namespace + name
        with self._archive.open(part) as source:
            for _, element in ElementTree.iterparse(source):
                if element.tag == tag:
                    yield element
                    element.clear()


def _date_styles(styles: ElementTree.Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        pattern = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = (
            "y" in pattern or "d" in pattern
        )
    cell_formats = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_formats
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _normalize_header(text: str) -> str:
    return text.replace("_", "").lower()


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
