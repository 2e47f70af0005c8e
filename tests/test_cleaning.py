"""Tests for standardization and its individual steps. All personal data in these records is synthetic."""

import csv
import logging

import pytest

from termwise.plans.cleaning.standardize import (
    AgeLimits,
    export_standardized,
    standardize,
)
from termwise.plans.cleaning.steps import export_sorted_records, repair_values
from termwise.sources.datasets import read_history
from tests import brute_force
from tests.support import (
    column,
    collect_dicts,
    create_raw_df,
    read_rows,
    collect_tuples,
)


def test_standardization_matches_brute_force(spark, rough_folder, either_route):
    expected = brute_force.standardize(read_rows(rough_folder, "matriculas", "fila"))
    assert (
        collect_dicts(standardize(read_history(spark, rough_folder)), "fila")
        == expected
    )


def test_nulls_are_filled_in_file_order_including_from_dropped_duplicates(
    spark, either_route
):
    rows = [(5, None), (5, "Cali"), (3, None), (3, "Neiva"), (1, None)]
    raw_df = create_raw_df(
        spark,
        *(
            {"identificacion": 1, "semestre": level, "ciudad": city}
            for level, city in rows
        )
    )
    assert collect_tuples(standardize(raw_df), "fila", "ciudad") == [
        (1, "cali"),
        (3, "cali"),
        (5, "neiva"),
    ]


def test_deduplication_penalizes_invalid_values_and_does_not_merge_records(spark):
    key = {"identificacion": 1, "semestre": 1}
    raw_df = create_raw_df(
        spark,
        key | {"edad": "99", "valor_semestre": "-5", "carrera": "Artes"},
        key | {"edad": "20", "promedio": "3.5"},
        key | {"edad": "21", "promedio": "4"},
    )
    assert collect_tuples(standardize(raw_df), "fila", "edad", "carrera") == [
        (2, 20, "sin definir")
    ]


def test_records_with_null_student_id_are_not_filled_from_each_other(
    spark, either_route
):
    raw_df = create_raw_df(
        spark, {"semestre": 1}, {"semestre": 1, "ciudad": "Cali"}, {"semestre": 2}
    )
    assert collect_tuples(standardize(raw_df), "fila", "identificacion", "ciudad") == [
        (2, None, "cali"),
        (3, None, "sin definir"),
    ]


def test_age_limits_apply_before_truncation_and_are_configurable(spark):
    raw_df = create_raw_df(
        spark, *({"edad": age} for age in ("13", "14", "20.7", "60", "60.5", None))
    )
    assert column(repair_values(raw_df), "edad") == [-1, 14, 20, 60, -1, -1]
    assert column(repair_values(raw_df, AgeLimits(10, 59)), "edad") == [
        13,
        14,
        20,
        -1,
        -1,
        -1,
    ]


def test_missing_column_raises_error_with_column_name(spark):
    with pytest.raises(ValueError, match="mora"):
        standardize(create_raw_df(spark, {}).drop("mora"))


def test_export_overwrites_dataset_and_reports_counts(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "termwise")
    export_standardized(create_raw_df(spark, {"identificacion": 9}), str(tmp_path))
    result = export_standardized(
        create_raw_df(spark, {"identificacion": 1}, {"identificacion": 1}, {}),
        str(tmp_path),
    )
    assert column(result.rows, "identificacion") == [1, None]
    assert (result.rows_read, result.rows_kept, result.duplicates_removed) == (3, 2, 1)
    assert "Read 3 records, kept 2, removed 1" in caplog.text


def test_sorted_export_is_lossless_and_ordered_by_file_name(
    spark, configure, rough_folder, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    exported_df = export_sorted_records(
        read_history(spark, rough_folder), str(tmp_path)
    )
    source_rows = read_rows(rough_folder, "matriculas", "fila")
    assert collect_dicts(exported_df.drop("position"), "fila") == source_rows

    files = sorted(tmp_path.glob("*.csv"))
    positions = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            positions += [
                int(record["position"]) for record in csv.DictReader(csv_file)
            ]
    assert len(files) > 1 and positions == list(range(1, len(source_rows) + 1))


def test_extra_columns_count_toward_completeness_and_are_cleaned(spark):
    raw_df = create_raw_df(spark, *[{"identificacion": 1, "semestre": 1}] * 2)
    raw_df = raw_df.selectExpr("*", "if(fila = 2, ' ¡Sí! ', NULL) AS extra_beca")
    assert column(standardize(raw_df), "extra_beca") == ["si"]
