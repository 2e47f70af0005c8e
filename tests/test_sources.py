"""Tests for readers and writers. All corrupt files and records used here are synthetic."""

import csv
import io
import random
import re
from pathlib import Path

import pytest

from termwise.operators.joins import BROADCAST_KEYS_SETTING
from termwise.sources import storage
from termwise.sources.keyed_table import KeyedTable
from termwise.sources.workbooks import read_workbooks
from tests.support import column, create_df, get_physical_plan, collect_tuples
from tests.workbook_files import build_header_row, text_cell, workbook, build_workbook

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    ",",
    "\n",
    "\r",
    "a\r\nb",
    "\n\n",
]
EDGE_CASE_STRINGS += ["#x", "\x00", '"\x00', '\x00",', "\ufeffé🎓", "NULL"]


def test_reads_all_cell_types_as_strings(spark, tmp_path):
    rich_text = "<r><t>Vi</t></r><r><t>lla</t></r><rPh><t>sound</t></rPh>"
    shared_strings = ["<t> Ana </t>", rich_text, "<t>N/A</t>", "<t>a_x000D_b</t>"]
    expected_by_cell = {
        '<c t="s"><v>0</v></c>': " Ana ",
        '<c t="s"><v>1</v></c>': "Villa",
        '<c t="s"><v>2</v></c>': None,
        '<c t="s"><v>3</v></c>': "a\rb",
        '<c t="str"><f>A1</f><v>computed</v></c>': "computed",
        '<c t="b"><v>0</v></c>': "False",
        '<c t="e"><v>#DIV/0!</v></c>': None,
        "<c><v>3.50</v></c>": "3.50",
        '<c s="1"><v>25569.75</v></c>': "1970-01-01",
        '<c s="2"><v>43890</v></c>': "2020-02-29",
        '<c s="3"><v>43890</v></c>': "43890",
        '<c s="1"><v>1E+20</v></c>': "1E+20",
        '<c t="d"><v>2020-02-29T10:00:00</v></c>': "2020-02-29",
        text_cell(" NA"): " NA",
    }
    rows_xml = build_header_row("Ciudad") + "".join(
        f"<row>{cell}</row>" for cell in expected_by_cell
    )
    (tmp_path / "a.xlsx").write_bytes(workbook(rows_xml, shared_strings))
    assert column(
        read_workbooks(spark, str(tmp_path)).records, "ciudad", "sheet_row"
    ) == list(expected_by_cell.values())


def test_maps_headers_to_columns_and_skips_blank_rows(spark, tmp_path):
    header = (
        text_cell("Notas", "A1")
        + text_cell("NOMBRE_alumno", "C1")
        + text_cell("FechaDesercion", "AB1")
    )
    rows_xml = (
        f'<row r="1">{header}</row>'
        f'<row r="2"><c r="C2"/>{text_cell("", "AB2")}</row>'
        f'<row r="5">{text_cell("Ana", "C5")}<c r="AB5" s="1"><v>1</v></c></row>'
        f'<row r="6">{text_cell("only a note", "A6")}</row>'
    )
    (tmp_path / "a.xlsx").write_bytes(workbook(rows_xml, properties='date1904="1"'))
    records_df = read_workbooks(spark, str(tmp_path)).records
    assert collect_tuples(
        records_df, "sheet_row", "nombre_alumno", "fecha_desercion", "ciudad"
    ) == [
        (5, "Ana", "1904-01-02", None),
        (6, None, None, None),
    ]


def test_unreadable_workbooks_are_reported_and_yield_no_rows(spark, tmp_path):
    valid_workbook = build_workbook([{"ciudad": "Cali"}])
    (tmp_path / "sede ñ").mkdir()
    files = {
        "a cut.xlsx": valid_workbook[:300],
        "b empty.xlsx": b"",
        "c text.xlsx": b"locked",
        "d torn.xlsx": workbook(
            build_header_row("Ciudad") + f"<row>{text_cell('lost')}</row><row><c>"
        ),
        "sede ñ/e 100%.xlsx": valid_workbook,
        "sede ñ/f.xlsx": valid_workbook,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    workbooks = read_workbooks(spark, str(tmp_path))
    assert collect_tuples(workbooks.records, "libro_id", "ciudad") == [
        (5, "Cali"),
        (6, "Cali"),
    ]
    assert collect_tuples(workbooks.unreadable, "libro_id") == [(1,), (2,), (3,), (4,)]


def test_numbered_mode_requires_numeric_filename_prefix(spark, tmp_path):
    (tmp_path / "enero.xlsx").write_bytes(build_workbook([{"ciudad": "Cali"}]))
    with pytest.raises(Exception, match="does not start with a number"):
        read_workbooks(spark, str(tmp_path), numbered=True).records.collect()


@pytest.mark.parametrize("read", [read_workbooks])
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


def test_keyed_table_upserts_across_snapshots(spark, tmp_path):
    schema = "key int, value int"
    table, expected = (
        KeyedTable(spark, str(tmp_path), schema, ["key"], max_changes=3),
        [],
    )
    assert table.read().count() == 0
    for version, keys in enumerate(
        [[1, 1, 2, None], [1], [None, None, 3], [1, 1], [2]]
    ):
        previous_rows = collect_tuples(table.read())
        table.write(create_df(spark, schema, [(key, version) for key in keys]))
        expected = [row for row in expected if row[0] not in keys] + [
            (key, version) for key in keys
        ]
        assert collect_tuples(table.read()) == collect_tuples(
            create_df(spark, schema, expected)
        )
        assert collect_tuples(table.read(before=version)) == previous_rows
    assert len(list(tmp_path.glob("*-snapshot"))) == 1


@pytest.fixture
def changed_table(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key bigint, level int, value bigint",
        ["key", "level"],
        max_changes=3,
    )
    table.overwrite(
        spark.range(50_000).selectExpr(
            "nullif(id, 0) AS key", "1 AS level", "xxhash64(id) AS value"
        )
    )
    for key in range(1, 5):
        table.write(create_df(spark, table.schema, [(key, 1, 0), (7, 1, key)]))
    return table


def test_small_changes_are_compacted_without_rewriting_snapshot(
    changed_table, tmp_path
):
    assert [
        len(list(tmp_path.glob(f"*-{kind}"))) for kind in ("snapshot", "folded")
    ] == [1, 1]
    assert changed_table.read().selectExpr(
        "count(*)", "count_if(value = 0)"
    ).first() == (50_000, 4)


def test_single_key_lookup_prunes_to_one_bucket(spark, changed_table):
    matched_df = changed_table.rows_for(create_df(spark, "key bigint", [(7,)]))
    assert collect_tuples(matched_df) == [(7, 1, 4)]
    assert set(
        re.findall(
            r"SelectedBucketsCount: (\d+ out of \d+)", get_physical_plan(matched_df)
        )
    ) == {"1 out of 8"}


def test_stored_rows_are_not_shuffled_when_broadcast_is_disabled(
    spark, configure, changed_table
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 11)
    configure(BROADCAST_KEYS_SETTING, 0)
    assert "Exchange" not in get_physical_plan(changed_table.read())
    matched_df = changed_table.rows_for(
        storage.materialize(
            spark.range(1000).selectExpr("nullif(id, 0) AS key"), "batch"
        )
    )
    assert collect_tuples(matched_df) == collect_tuples(
        changed_table.read().filter("key IS NULL OR key < 1000")
    )
    shuffled_tables = re.findall(
        r"(?s)- Exchange .*?FileScan parquet (\S*)\[", get_physical_plan(matched_df)
    )
    assert set(shuffled_tables) == {""} and "Broadcast" not in get_physical_plan(
        matched_df
    )


def test_uncommitted_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.write(spark.range(2))
    table.write(spark.range(9))
    next(tmp_path.glob("*1-changes/_SUCCESS")).unlink()
    assert table.read().count() == 2
    table.write(spark.range(3))
    assert table.read().count() == 3


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "sample")
    checkpoint_dir = (
        spark.conf.get(storage.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(checkpoint_dir.removeprefix("file:")).as_posix() in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("write", [storage.write_table])
def test_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path, write):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()
