import math
from collections import Counter
from itertools import cycle

import pytest

from termwise.llm import queries
from termwise.llm.mixing import Mixture
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import (
    create_df,
    get_physical_plan,
    read_rows,
    get_sample_folder,
    collect_tuples,
)


def make_source_df(spark, rows):
    rows_with_lengths = [(*row, row[2] and len(row[2]) or 0) for row in rows]
    schema = "doc_id bigint, source string, text string, n_chars bigint"
    return with_conflicting_columns(create_df(spark, schema, rows_with_lengths))


def count_words(text):
    return len((text or "").encode().split())


def compute_expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((3, 1, 2)),
        )
    )
    capped_targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        capped_targets |= {
            source: 2 * source_sizes[source]
            for source in sources_over_cap
            if weights.pop(source)
        }


def check_allocation(allocation_df, rows):
    source_sizes = Counter()
    allocated_words = Counter()
    truncated_counts = Counter()
    for _, source, text in rows:
        source_sizes[source] += count_words(text)
    targets = compute_expected_targets(source_sizes)
    actual = allocation_df.collect()
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (row[0], count_words(row[2])) for row in rows
    )
    for row in actual:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        allocated_words[row.source] += row.taken
        truncated_counts[row.source] += bool(row.size and row.taken % row.size)
    assert (
        dict(allocated_words) == {row.source: math.floor(row.target) for row in actual}
        and max(truncated_counts.values()) <= 1
    )


EDGE_CASE_ROWS = [
    *((doc_id, "hot", generate_text(doc_id, 20 + doc_id)) for doc_id in range(200)),
    (200, "hot", None),
    (201, "é", generate_text(0, 40_000)),
    (202, "Z", " one\ttwo\x0bthree\xa0still\n"),
    (None, None, "no id and no source"),
    (203, "wordless", " "),
    *[(204, "repeats", "again")] * 20_001,
]


def test_query_meets_word_targets_exactly_without_python_udfs(spark):
    data_dir = get_sample_folder("sf0.01")
    allocation_df = queries.source_mix(spark, data_dir)
    rows = read_rows(data_dir, "documents", "doc_id")
    check_allocation(
        allocation_df, [(row["doc_id"], row["source"], row["text"]) for row in rows]
    )
    assert "Python" not in get_physical_plan(
        allocation_df
    ) and "SinglePartition" not in get_physical_plan(allocation_df)


def test_edge_case_allocation_is_independent_of_partitioning(spark, configure):
    allocation_df = queries.TRAINING_MIX.allocate(make_source_df(spark, EDGE_CASE_ROWS))
    check_allocation(allocation_df, EDGE_CASE_ROWS)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert collect_tuples(
        queries.TRAINING_MIX.allocate(make_source_df(spark, EDGE_CASE_ROWS[::-1]))
    ) == collect_tuples(allocation_df)


@pytest.mark.parametrize(
    "mixture",
    [queries.TRAINING_MIX, Mixture({"é": 2, "repeats": 1, None: 0.001}, volume=0.5)],
)
def test_sampled_word_counts_match_allocation(spark, mixture):
    docs = make_source_df(spark, EDGE_CASE_ROWS)
    allocated_words = Counter()
    sampled_words = Counter()
    text_by_id = {doc_id: text for doc_id, _, text in EDGE_CASE_ROWS}
    for row in mixture.allocate(docs).collect():
        allocated_words[row.doc_id] += row.taken
    sampled_df = mixture.draw(docs)
    for row in sampled_df.collect():
        assert (
            text_by_id[row.doc_id].startswith(row.text)
            and row.n_chars == len(row.text)
            and row.key == "extra"
        )
        sampled_words[row.doc_id] += count_words(row.text)
    assert sampled_df.columns == docs.columns and dict(sampled_words) == dict(
        +allocated_words
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", ""), (2, None, None)]])
def test_empty_table_or_empty_texts(spark, rows):
    docs = make_source_df(spark, rows)
    assert collect_tuples(queries.TRAINING_MIX.allocate(docs), "target", "taken") == [
        (0.0, 0)
    ] * len(rows)
    assert queries.TRAINING_MIX.draw(docs).isEmpty()
