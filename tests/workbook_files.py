"""Helpers that build small XLSX files for the tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_PACKAGE_RELS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)
_OFFICE_RELS_URI = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Cell styles: 0 general, 1 built-in date, 2 custom date, 3 a number followed by the word "days".
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/>'
    '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def text_cell(text: str, address: str | None = None) -> str:
    address_attr = f' r="{address}"' if address else ""
    return f'<c{address_attr} t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def build_header_row(*headers: str) -> str:
    return f'<row r="1">{"".join(map(text_cell, headers))}</row>'


def workbook(
    rows_xml: str, shared_strings: Sequence[str] = (), properties: str = ""
) -> bytes:
    """Build a workbook whose first listed sheet contains ``rows_xml``. A decoy sheet is stored as sheet1.xml."""
    parts = {
        "_rels/.rels": _build_relationships_xml({"officeDocument": "xl/workbook.xml"}),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_OFFICE_RELS_URI}"><workbookPr {properties}/><sheets>'
        '<sheet name="Datos" r:id="worksheet"/><sheet name="Notas" r:id="decoy"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            {
                "worksheet": "/xl/worksheets/sheet2.xml",
                "decoy": "worksheets/sheet1.xml",
                "styles": "styles.xml",
                "sharedStrings": "sharedStrings.xml",
            }
        ),
        "xl/worksheets/sheet1.xml": _sheet(
            build_header_row("Ciudad") + f"<row>{text_cell('decoy')}</row>"
        ),
        "xl/worksheets/sheet2.xml": _sheet(rows_xml),
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{_STYLES_XML}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()


def build_workbook(records: Sequence[Mapping[str, object]]) -> bytes:
    """Build a workbook with a header row and one row of text cells per record."""
    fields = list(dict.fromkeys(field for record in records for field in record))
    rows = (
        "".join(text_cell(str(record.get(field, ""))) for field in fields)
        for record in records
    )
    return workbook(
        build_header_row(*fields) + "".join(f"<row>{cells}</row>" for cells in rows)
    )


def _sheet(rows_xml: str) -> str:
    return (
        f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
    )


def _build_relationships_xml(targets: Mapping[str, str]) -> str:
    relationships = (
        f'<Relationship Id="{rel_type}" Type="{_OFFICE_RELS_URI}/{rel_type}" Target="{target}"/>'
        for rel_type, target in targets.items()
    )
    return (
        f"<Relationships {_PACKAGE_RELS_XMLNS}>{''.join(relationships)}</Relationships>"
    )
