"""Tests for the physical plan properties that determine whether a job scales to 1000x the data volume."""

import re

import pytest
from termwise.operators.joins import BROADCAST_BYTES_SETTING
from termwise.operators.skew import HOT_KEY_SETTING
from termwise.plans.cleaning.standardize import standardize
from termwise.registry import discover_queries
from termwise.sources.datasets import read_history
from termwise.sources.storage import materialize
from tests.support import get_physical_plan, get_sample_folder

QUERIES = discover_queries()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)(?<!Reused)Exchange ", plan))


@pytest.fixture
def plan(spark, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    return lambda name: get_physical_plan(
        QUERIES[name](spark, get_sample_folder("sf0.001"))
    )


def get_non_skewed_branch(plan: str) -> str:
    """Return the plan text before the first file scan, which is the branch that processes all non-skewed student keys."""
    branch, _, scans = plan.partition("FileScan")
    assert (
        "matriculas.parquet" in scans.partition("\n")[0]
        and scans.count("matriculas.parquet") == 1
    )
    return branch


def test_standardization_shuffles_non_skewed_keys_once_without_python_udfs(
    spark, configure, either_route
):
    configure("spark.sql.maxMetadataStringLength", 2000)
    plan = get_physical_plan(
        standardize(read_history(spark, get_sample_folder("sf0.001")))
    )
    assert count_shuffles(get_non_skewed_branch(plan)) == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name, total", [("running_debt", 0), ("raw_to_program_kpis", 1)]
)
def test_student_windows_reuse_standardization_shuffle_and_prune_address_column(
    plan, either_route, name, total
):
    physical_plan = plan(name)
    assert (
        count_shuffles(get_non_skewed_branch(physical_plan)) == 1 + total
        and "direccion" not in physical_plan
    )


def test_imputation_splits_hot_key_into_ranges(spark, configure, rough_folder):
    configure(HOT_KEY_SETTING, 100)
    plan = get_physical_plan(standardize(read_history(spark, rough_folder)))
    assert re.search(r"hashpartitioning\(identificacion#\d+L, _range", plan)


def test_dimensions_are_broadcast_only_within_size_threshold(plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    broadcast_plan = plan("master_view")
    assert (
        broadcast_plan.count("BroadcastHashJoin"),
        count_shuffles(broadcast_plan),
    ) == (9, 2)
    configure(BROADCAST_BYTES_SETTING, 100)
    assert "Broadcast" not in plan("master_view")


def test_dropout_filter_is_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: \[.*Not\(EqualTo\(id_fecha_desercion,39991231\)\)",
        plan("top_programs_by_loss"),
    )


@pytest.mark.parametrize(
    "name", ["arrears_spells", "reentry_after_dropout", "dropout_survival_curve"]
)
def test_history_queries_avoid_sort_aggregate_and_prune_unused_columns(plan, name):
    physical_plan = plan(name)
    assert "SortAggregate" not in physical_plan and "telefono" not in physical_plan


@pytest.mark.parametrize(
    "name", ["master_view", "cohort_retention", "student_trajectories"]
)
def test_aqe_splits_skewed_partitions_in_student_fact_join(
    spark, configure, rough_folder, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    df = QUERIES[name](spark, rough_folder)
    df.collect()
    assert re.search(r"Join\(skew=true\) \[id_alumno", get_physical_plan(df))
