"""Tests for the CLI, run in-process with the test Spark session."""

import json
from pathlib import Path

from termwise.cli import main
from termwise.registry import discover_queries
from termwise.warehouse import Warehouse
from tests.support import get_sample_folder, collect_tuples
from tests.workbook_files import build_workbook


def test_end_to_end_from_workbooks_to_reports(spark, tmp_path, capsys):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    warehouse_dir = str(tmp_path / "out" / "warehouse")
    input_dir.mkdir()
    record = {
        "identificacion": 1,
        "semestre": 9,
        "carrera": "Artes",
        "valor_semestre": 100,
    }
    (input_dir / "enero.xlsx").write_bytes(
        build_workbook([record | {"fecha_desercion": "2020-03-01"}])
    )
    assert main(["build", str(input_dir), output_dir, "--run-date", "2026-01-31"]) == 0

    assert main(["dashboard", warehouse_dir, "summary", "--carrera", "artes"]) == 0
    assert json.loads(capsys.readouterr().out)["total_unidades"] == 105
    assert main(["report", warehouse_dir, "Perdida_por_Carrera"]) == 0
    assert "105.00" in capsys.readouterr().out
    sql = "SELECT id_fecha_creacion FROM d_semestre WHERE semestre = :level"
    assert (
        main(
            [
                "sql",
                warehouse_dir,
                sql,
                "--parameter",
                "level",
                "9",
                "--save",
                str(tmp_path / "answer"),
            ]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [(20260131,)]
    for query_name in ("cleaning_audit", "resolve_student_identities"):
        assert main(["query", query_name, output_dir]) == 0


def test_each_stage_can_start_from_previous_stage_output(spark, tmp_path, caplog):
    def run_command(command: str, source: str, output: str, *options: str) -> int:
        return main([command, str(tmp_path / source), str(tmp_path / output), *options])

    def collect_tables(folder: str) -> dict:
        return {
            name: collect_tuples(df)
            for name, df in Warehouse.read(spark, str(tmp_path / folder))
            .tables()
            .items()
        }

    (tmp_path / "in").mkdir()
    for name, city in (("a", "Cali"), ("b", "Neiva, Huila" * 5)):
        records = [
            {
                "identificacion": 1,
                "semestre": level,
                "ciudad": city,
                "direccion": "a\nb",
            }
            for level in (1, 2)
        ]
        (tmp_path / "in" / f"{name}.xlsx").write_bytes(build_workbook(records))
    assert (
        run_command("build", "in", "direct") == run_command("convert", "in", "csv") == 0
    )
    assert run_command("build", "csv/records", "by-csv", "--format", "csv") == 0
    assert collect_tables("by-csv/warehouse") == (
        expected := collect_tables("direct/warehouse")
    )

    standardize_args = [
        "query",
        "standardize_enrollments",
        str(tmp_path / "direct"),
        "--output",
        str(tmp_path / "clean"),
    ]
    assert main(standardize_args) == 0
    assert (
        run_command("model", "clean", "model", "--customary-names")
        == run_command("load", "model", "by-stages")
        == 0
    )
    assert (
        next((tmp_path / "model" / "d_motivo").glob("*.csv"))
        .read_text()
        .startswith("id_motivo,tipo\n")
    )
    assert collect_tables("by-stages") == expected

    assert (
        run_command("build", "csv/files", "direct", "--format", "csv")
        == run_command("model", "csv/records", "model")
        == 1
    )
    assert (
        "No record can be loaded" in caplog.text
        and collect_tables("direct/warehouse") == expected
    )


def test_named_query_writes_files_to_output_folder(spark, tmp_path):
    assert (
        main(
            [
                "query",
                "filter_options",
                get_sample_folder("sf0.001"),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert json.loads(next(tmp_path.glob("*.json")).read_text())["semestres"][0] == -1
    assert (
        main(
            [
                "query",
                "master_view",
                get_sample_folder("sf0.001"),
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )


def test_missing_input_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert main(["build", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1
    assert "Stage convert failed: Input not found" in caplog.text


def test_invalid_arguments_are_reported(spark, caplog):
    assert (
        main(["dashboard", get_sample_folder("sf0.001"), "kpis", "--semestre", "uno"])
        == 1
    )
    assert "semestre must be a whole number" in caplog.text
    assert main(["sql", get_sample_folder("sf0.001"), "SELECT * FROM d_alumnos"]) == 1


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in query_docs
    ] == []
