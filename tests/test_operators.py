"""Tests for the generic DataFrame operators against expected results computed in plain Python."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from termwise.operators import joins, skew
from termwise.operators.components import connected_components
from termwise.operators.distinct import count_entities
from termwise.operators.imputation import impute_nulls
from termwise.operators.numbering import (
    RANGE_COLUMN,
    with_row_numbers,
    with_quantile_ranges,
    with_running_totals,
)
from termwise.operators.runs import with_run_numbers
from tests.support import column, create_df, get_physical_plan, collect_tuples


@pytest.fixture(params=[1, 7])
def any_partitioning(request, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", request.param)


def test_impute_nulls_forward_fills_then_backfills(
    spark, either_route, any_partitioning
):
    rng = random.Random(1)
    keys = [rng.choice([1, 1, 1, 2, None, 100 + i // 2]) for i in range(400)]
    values = [f"v{i}" if i > 90 and rng.random() < 0.04 else None for i in range(400)]
    df = create_df(
        spark,
        "fila bigint, key int, value string",
        zip((i**3 for i in range(400)), keys, values),
    )

    def get_expected_value(i):
        search_order = (
            [*range(i, -1, -1), *range(i, 400)] if keys[i] is not None else [i]
        )
        return next(
            (values[j] for j in search_order if keys[j] == keys[i] and values[j]), None
        )

    assert column(impute_nulls(df, "key", "fila", ["value"]), "value") == [
        get_expected_value(i) for i in range(400)
    ]


def test_hot_key_is_detected_at_default_threshold(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key")
    assert collect_tuples(df.filter(skew.find_hot_keys(df, "key")).distinct()) == [
        (-1,)
    ]


def test_keys_beyond_max_hot_keys_use_non_skewed_path(spark, configure, monkeypatch):
    configure(skew.HOT_KEY_SETTING, 1)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    keys = [None] * 5 + [1] * 4 + [2] * 3 + [3]
    df = create_df(spark, "fila int, key int", enumerate(keys))
    aggregated_df = skew.with_group_aggregates(df, ["key"], {"size": F.count("*")})
    assert column(aggregated_df, "size") == [keys.count(key) for key in keys]
    labels_df = create_df(
        spark, "key int, label string", [(1, "a"), (2, "b"), (None, "never")]
    )
    assert column(skew.skew_aware_left_join(df, labels_df, "key"), "label") == [
        {1: "a", 2: "b"}.get(key) for key in keys
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_semi_join_broadcasts_keys_only_within_limit(spark, configure, limit, join):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(joins.BROADCAST_KEYS_SETTING, limit)
    df = create_df(spark, "fila int, key int", enumerate([1, 2, None, 1]))
    matched_df = joins.semi_join_batch(
        df, create_df(spark, "key int", [(1,), (1,), (None,)]), ["key"]
    )
    assert column(matched_df, "fila") == [0, 2, 3]
    assert join in get_physical_plan(matched_df)


def test_quantile_ranges_are_balanced_for_skewed_values(spark):
    df = spark.range(8000).selectExpr("if(id < 7000, id, id * id * id) AS value")
    sizes = [
        size
        for _, size in collect_tuples(
            with_quantile_ranges(df, "value", 8).groupBy(RANGE_COLUMN).count()
        )
    ]
    assert len(sizes) == 8 and max(sizes) < 1300


@pytest.mark.parametrize("keep_sorted", [False, True])
def test_row_numbers_are_consecutive(spark, any_partitioning, keep_sorted):
    df = spark.range(500).selectExpr("id", "if(id % 3 = 0, NULL, id % 2) AS kind")
    numbered_df = with_row_numbers(
        df, [F.asc_nulls_last("kind"), F.desc("id")], "n", keep_sorted=keep_sorted
    )
    expected = sorted(
        range(500), key=lambda value: (2 if value % 3 == 0 else value % 2, -value)
    )
    assert collect_tuples(numbered_df, "n", "id") == list(enumerate(expected, 1))


def test_row_numbers_can_restart_per_group(spark, any_partitioning):
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 2 THEN 'b' WHEN id < 250 THEN 'a' ELSE 'c' END AS kind"
    )
    numbered_df = with_row_numbers(df, ["id"], "n", restart_on="kind")
    assert column(numbered_df, "n", "id") == [
        *range(1, 3),
        *range(1, 249),
        *range(1, 51),
    ]


def test_running_totals_are_exact_when_most_values_tie(spark, any_partitioning):
    amounts = [Decimal("99999999999999.01")] * 10 + [Decimal("0.10")] * 190
    df = create_df(spark, "fila int, amount decimal(38,2)", enumerate(amounts))
    totals_df = with_running_totals(
        df, [F.desc("amount"), "fila"], {"total": F.col("amount")}
    )
    assert column(totals_df, "total") == list(accumulate(amounts))
    assert set(column(totals_df, "final_total")) == {sum(amounts)}


def test_run_number_increments_on_state_change(spark):
    states = [(0, 1, None), (1, 1, None), (2, 1, "a"), (5, 1, None), (9, 2, "a")]
    df = create_df(spark, "fila int, key int, state string", states)
    runs_df = with_run_numbers(df, "key", "fila", ["state"])
    assert column(runs_df, "run") == [1, 1, 2, 3, 1]
    assert column(runs_df, "is_last") == [False, False, False, True, True]


def test_counts_distinct_entities_per_grouping_set(spark):
    visits = [(1, "x", 1, True), (1, "x", 2, False), (2, "x", 2, False)]
    df = create_df(spark, "who int, a string, b int, flag boolean", visits)
    counts_df = count_entities(df.union(df), "who", "flag", [(), ("b",), ("a", "b")])
    assert collect_tuples(counts_df, "grouping", "a", "b", "entities", "flagged") == [
        (0, None, None, 2, 1),
        (1, None, 1, 1, 1),
        (1, None, 2, 2, 0),
        (2, "x", 1, 1, 1),
        (2, "x", 2, 2, 0),
    ]


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1200), 200)
    groups = [list(range(300)), shuffled_nodes, list(range(2000, 2300)), [-1, -2, -3]]
    edges = [pair for chain in groups[:2] for pair in zip(chain, chain[1:])]
    edges += [(2299, spoke) for spoke in groups[2]] + [
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
        (9999, 9999),
    ]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    members_df = components_df.groupBy("component").agg(F.collect_list("node"))
    assert sorted(sorted(nodes) for _, nodes in members_df.collect()) == sorted(
        map(sorted, groups)
    )
