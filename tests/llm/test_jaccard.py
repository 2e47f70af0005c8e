import random
from fractions import Fraction
from itertools import combinations, product

import pyarrow as pa
import pytest

from termwise.llm import queries
from termwise.llm.jaccard import JaccardJoin
from termwise.llm.shingles import build_shingle_sets
from termwise.llm.signature_tree import find_similar_pairs
from tests.llm.support import documents, generate_words, generate_text
from tests.support import read_rows, get_sample_folder, collect_tuples


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        if words
        else set()
    )


def meets_jaccard_threshold(a, b, percent=80):
    return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))


def brute_force_groups(rows, width=5, percent=80):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if groups[a] is not groups[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], percent
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    )


def generate_near_duplicates(seed, num_base_texts, num_texts):
    """Generate texts by applying a few random edits to earlier ones, so that many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [generate_words(rng, rng.randint(3, 150)) for _ in range(num_base_texts)]
    while len(texts) < num_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["of", "the"], k=rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_dual_traversal_finds_exactly_the_similar_pairs():
    texts = generate_near_duplicates(1, 6, 200)
    reference_sets = [shingles(text) for text in texts]
    left = build_shingle_sets(pa.array(texts[:130]), 5)
    right = build_shingle_sets(pa.array(texts[130:]), 5)

    def collect_pairs(*sides):
        return sorted(
            pair
            for a, b in find_similar_pairs(*sides, Fraction(4, 5))
            for pair in zip(a, b)
        )

    assert left.sizes.tolist() == [
        len(shingle_set) for shingle_set in reference_sets[:130]
    ]
    assert collect_pairs(left, left) == [
        (a, b)
        for a, b in combinations(range(130), 2)
        if meets_jaccard_threshold(reference_sets[a], reference_sets[b])
    ]
    expected_cross_pairs = [
        (a, b)
        for a, b in product(range(130), range(70))
        if meets_jaccard_threshold(reference_sets[a], reference_sets[130 + b])
    ]
    assert expected_cross_pairs and collect_pairs(left, right) == expected_cross_pairs


@pytest.mark.parametrize("width, percent, shard_tokens", [(5, 80, 500), (2, 93, 60)])
def test_groups_match_brute_force_across_many_shards(
    spark, width, percent, shard_tokens
):
    rows = list(enumerate(generate_near_duplicates(width, 8, 400)))
    groups_df = JaccardJoin(width, percent / 100, shard_tokens).groups(
        documents(spark, rows)
    )
    assert collect_tuples(groups_df) == brute_force_groups(rows, width, percent)


def test_link_counts_match_brute_force(spark):
    texts = [*generate_near_duplicates(3, 5, 200), None, None]
    shingle_sets = list(map(shingles, texts))
    counts_df = JaccardJoin(shard_tokens=800).link_counts(
        documents(spark, enumerate(texts))
    )
    assert collect_tuples(counts_df) == list(
        enumerate(
            sum(meets_jaccard_threshold(a, b) for b in shingle_sets) - bool(a)
            for a in shingle_sets
        )
    )


def test_query_matches_brute_force(spark):
    data_dir = get_sample_folder("sf0.01")
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_dir, "documents", "doc_id")
    ]
    assert collect_tuples(
        queries.near_duplicate_groups(spark, data_dir)
    ) == brute_force_groups(rows)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two Words"),
    (5, "two\twords\n"),
    (5, "two\twords\n"),
    (None, "TWO WORDS"),
    (6, "É"),
    (7, "é"),
    (8, "a b c d e f g h"),
    (9, "a b c d e f g h i"),
    (10, generate_text(1, 200_000)),
    (11, generate_text(1, 190_000)),
    (12, "said twice"),
    (12, "said twice"),
    (12, "same id, another text"),
]


def test_edge_case_rows_and_inclusive_threshold(spark):
    assert collect_tuples(JaccardJoin().groups(documents(spark, EDGE_CASE_ROWS))) == [
        *[
            (None, 1, 4),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
        ],
        *[
            (8, 4, 8),
            (9, 5, 8),
            (10, 199_996, 10),
            (11, 189_996, 10),
            (12, 1, 12),
            (12, 1, 12),
            (12, 1, 12),
        ],
    ]


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (1, 2, 3, 4, 6, 7, 8, 10, 12, 12)
    ]


def test_empty_table(spark):
    assert JaccardJoin().deduplicate(documents(spark, [])).isEmpty()
