"""Tests for reports, dashboard documents and ad-hoc SQL against small test warehouses."""

import json

import pytest
from pyspark.sql import functions as F

from termwise.model import LOSS_COLUMN, TABLES
from termwise.plans.reporting import dashboard, documents, filters, queries, reports
from termwise.plans.reporting.adhoc import RISK_BY_STRATUM_SQL, run_sql
from termwise.plans.reporting.dashboard import KpiTargets
from termwise.plans.reporting.filters import Filter
from termwise.warehouse import Warehouse
from tests.support import get_sample_folder, build_test_warehouse, collect_tuples


@pytest.fixture(scope="module")
def college(spark):
    dropout = {
        "carrera": "artes",
        "level": 10,
        "estrato": "10",
        "student": "x",
        "dropped": True,
    }
    return build_test_warehouse(
        spark,
        *({"carrera": "artes", "level": 2, "estrato": "2"} for _ in range(10)),
        dropout | {LOSS_COLUMN: 20_000_000, "motivo": "salud"},
        dropout | {LOSS_COLUMN: 5_000_000},
        {
            "carrera": "leyes",
            "level": 10,
            "estrato": "10",
            "id_fecha_inicio_semestre": 20190105,
        },
    )


def json_round_trip(document):
    return json.loads(documents.to_json_string(document))


def test_age_report_includes_all_bands_and_starts_at_sixteen(spark):
    warehouse = build_test_warehouse(
        spark,
        *(
            {"edad": age, "dropped": True}
            for age in (None, -1, 15, 16, 20, 21, 41, 101)
        ),
    )
    report_df = reports.build_business_report(warehouse, "Desercion_por_Edad")
    assert report_df.columns == ["Rango_Edad", "Cantidad_Desertores"]
    assert list(map(tuple, report_df.collect())) == [
        ("15-20", 2),
        ("21-25", 1),
        ("26-30", 0),
        ("31-40", 0),
        ("41+", 1),
    ]
    assert (
        reports.build_business_report(
            warehouse, "Desercion_por_Edad", include_lowest_age=True
        ).first()[1]
        == 3
    )


@pytest.mark.parametrize("name", reports.REPORTS)
def test_each_report_can_be_built_individually(college, name):
    total = sum(
        row[1] for row in reports.build_business_report(college, name).collect()
    )
    assert total == (25_000_000 if name == "Perdida_por_Carrera" else 2)


def test_publish_overwrites_previous_reports(spark, college, tmp_path):
    reports.publish_reports(college, str(tmp_path))
    assert {path.name for path in tmp_path.glob("report=*")} == {
        f"report={name}" for name in reports.REPORTS
    }
    published_df = reports.publish_reports(
        build_test_warehouse(spark, {}), str(tmp_path)
    )
    assert set(collect_tuples(published_df, "report", "cantidad_desertores")) == {
        ("Desercion_por_Edad", 0)
    }
    row_counts = [
        spark.read.parquet(str(tmp_path / f"report={name}")).count()
        for name in reports.REPORTS
    ]
    assert sorted(row_counts) == [0] * 9 + [5]


def test_failed_publish_preserves_previous_reports(
    spark, college, tmp_path, monkeypatch
):
    count_before = reports.publish_reports(college, str(tmp_path)).count()
    failing_df = reports.business_reports(college).withColumn(
        "label", F.raise_error("lost input").cast("string")
    )
    monkeypatch.setattr(reports, "business_reports", lambda _: failing_df)
    with pytest.raises(Exception, match="lost input"):
        reports.publish_reports(college, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == count_before


def test_classifies_reasons_by_like_pattern(college):
    assert collect_tuples(
        reports.summarize_reason_classes(college, "%LUD"), "tipo", "cantidad"
    ) == [("Mixta", 1), ("Área", 12)]


def test_kpi_document_counts_students_and_sorts_levels_numerically_and_strata_as_strings(
    college,
):
    assert json_round_trip(
        documents.build_kpi_documents(dashboard.kpis(college, Filter("", "")))
    ) == {
        "carrera": None,
        "semestre": None,
        "success": True,
        "kpi1_tasa_desercion": [
            {"semestre": 2, "tasa_desercion": 0},
            {"semestre": 10, "tasa_desercion": 50},
        ],
        "kpi2_impacto_economico": [{"impacto_economico": 25_000_000}],
        "kpi3_concentracion_riesgo": [
            {"estrato": "10", "estudiantes": 2, "desertores": 1, "tasa_riesgo": 50},
            {"estrato": "2", "estudiantes": 10, "desertores": 0, "tasa_riesgo": 0},
        ],
    }


def test_summary_daily_and_menu_documents(college):
    summary_doc = json_round_trip(
        documents.build_summary_documents(
            dashboard.summary(college, Filter("artes", "10"))
        )
    )
    assert (
        summary_doc["success"],
        summary_doc["total_servicios"],
        summary_doc["total_unidades"],
    ) == (True, 2, 25_000_000)
    assert summary_doc["tipos"] == [
        {"tipo": "salud", "cantidad": 1},
        {"tipo": "x", "cantidad": 1},
    ]
    daily_doc = json_round_trip(
        documents.build_daily_document(dashboard.count_daily_enrollments(college))
    )
    assert daily_doc["datos"] == [
        {"fecha": "2019-01-05", "cantidad": 1},
        {"fecha": "2020-02-01", "cantidad": 12},
    ]
    menu_doc = json_round_trip(
        documents.build_menu_document(filters.get_menu_options(college))
    )
    assert (menu_doc["carreras"], menu_doc["semestres"]) == (
        ["artes", "leyes"],
        [2, 10],
    )


@pytest.mark.parametrize(
    ("only", "targets", "expected"),
    [
        (
            Filter(),
            KpiTargets(),
            (25, "ALERTA", 25_000_000, 50, "CUMPLE", 50, "ALERTA"),
        ),
        (
            Filter(),
            KpiTargets(25, 25_000_000, 50),
            (25, "CUMPLE", 25_000_000, 100, "CUMPLE", 50, "CUMPLE"),
        ),
        (
            Filter(semestre=10),
            KpiTargets(impact=1000),
            (50, "ALERTA", 25_000_000, 100, "ALERTA", 50, "ALERTA"),
        ),
        (
            Filter("no such program"),
            KpiTargets(),
            (None, "ALERTA", 0, 0, "CUMPLE", None, "CUMPLE"),
        ),
    ],
)
def test_scorecard(college, only, targets, expected):
    assert [
        row[2:]
        for row in collect_tuples(
            dashboard.scorecard(dashboard.kpis(college, only), targets)
        )
    ] == [expected]


@pytest.mark.parametrize("figures", [dashboard.summary, dashboard.kpis])
def test_single_filter_result_matches_full_output(spark, figures):
    warehouse = Warehouse.read(spark, get_sample_folder("sf0.001"))
    all_rows = collect_tuples(figures(warehouse))
    program = warehouse.facts("carrera").first().carrera
    for filter_key in ((program, None), (program, 1)):
        assert collect_tuples(figures(warehouse, Filter(*filter_key))) == [
            row for row in all_rows if row[:2] == filter_key
        ]


def test_writes_one_document_per_filter(spark, tmp_path):
    summary_df = queries.dashboard_summary(
        spark, get_sample_folder("sf0.001"), str(tmp_path)
    )
    written_docs = [
        json.loads(line)
        for file in tmp_path.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert len(written_docs) == summary_df.count()
    assert {
        (doc["carrera"], doc["semestre"]): doc["tipos"] for doc in written_docs
    } == {
        (row.carrera, row.semestre): json.loads(row.tipos)
        for row in summary_df.collect()
    }


@pytest.mark.parametrize(
    ("carrera", "semestre", "students"),
    [
        ("", "", 12),
        (None, None, 12),
        ("artes", "10", 1),
        (None, 2, 10),
        ("' OR '1' = '1", "", 0),
        ("", "2 OR 1", 0),
    ],
)
def test_sql_parameters_are_bound_as_literals(college, carrera, semestre, students):
    rows = run_sql(
        college, RISK_BY_STRATUM_SQL, {"carrera": carrera, "semestre": semestre}
    ).collect()
    assert sum(row.estudiantes for row in rows) == students


def test_sql_registers_all_tables_with_label_column_aliases(spark, college):
    sql = """SELECT m.tipo, c.nombre
             FROM F_HechoMatricula JOIN D_Motivo m USING (id_motivo) JOIN D_Carrera c USING (id_carrera)"""
    assert ("salud", "artes") in collect_tuples(run_sql(college, sql))
    assert all(map(spark.catalog.tableExists, TABLES))
