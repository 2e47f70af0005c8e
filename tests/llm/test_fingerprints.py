import random
from os.path import commonprefix

from pyspark.sql import functions as F

from termwise.llm.fingerprints import (
    BASE,
    MODULUS,
    longest_common_extension,
    compare_texts,
    fingerprint,
    spans_equal,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import create_df, collect_tuples


def reference_fingerprint(text):
    hash_value = 0
    for char in reversed(text):
        hash_value = (hash_value * BASE + ord(char) + 1) % MODULUS
    return f"{len(text):08x}{hash_value:016x}"


def test_fingerprint_matches_reference_polynomial_hash(spark):
    texts = [None, "", "\0", "\U0010ffff" * 5000, generate_text(0, 100_000)]
    rows = [(None, "no id"), *enumerate(texts), *[(6, "é")] * 2]
    result_df = documents(spark, rows).select("doc_id", fingerprint("text"))
    assert collect_tuples(result_df) == [
        (doc_id, reference_fingerprint(text or "")) for doc_id, text in rows
    ]


def test_span_equality_and_extensions_match_direct_comparison(spark):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices("aaaaaa😀", k=rng.randint(0, 30)))

    rows = [
        (row_id, random_text(), random_text(), *rng.choices(range(-1, 12), k=3))
        for row_id in range(2000)
    ]
    df = create_df(
        spark,
        "id int, a string, b string, i int, j int, n int",
        [*rows, (2000, "a", "a", None, 0, 1)],
    )
    span_args = ("a", F.col("i"), "b", F.col("j"))

    def compute_expected(row_id, a, b, i, j, n):
        is_equal = (
            min(i, j, n) >= 0
            and i + n <= len(a)
            and j + n <= len(b)
            and a[i : i + n] == b[j : j + n]
        )
        return (
            row_id,
            is_equal,
            len(commonprefix([a[i:], b[j:]])) if min(i, j) >= 0 else 0,
        )

    result_df = df.select(
        "id", spans_equal(*span_args, F.col("n")), longest_common_extension(*span_args)
    )
    assert collect_tuples(result_df) == [
        *(compute_expected(*row) for row in rows),
        (2000, None, None),
    ]


def test_similarity_is_fraction_of_common_prefix_and_suffix(spark):
    pairs = [
        ("abcdef", "abXdef"),
        ("aaaa", "aa"),
        ("same", "same"),
        (None, ""),
        ("", "x"),
        ("ab", "ba"),
    ]
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    df = with_conflicting_columns(
        create_df(spark, "id int, one string, other string", rows)
    )
    result_df = df.select("id", F.inline(compare_texts("one", "other")["others"])).drop(
        "fingerprint"
    )
    expected = [(2, 3, 5 / 6), (2, 0, 0.5), (4, 0, 1), (0, 0, 1), (0, 0, 0), (0, 0, 0)]
    assert [row[1:] for row in collect_tuples(result_df)] == expected


def test_similarity_counts_matching_spans_between_edits(spark):
    text = generate_text(1, 400)[:1000]
    head = generate_text(2, 400)[:500]
    tail = generate_text(3, 400)[:500]
    cases = [
        (f"<{text}>", f"[{text}]", 1000 / 1002),
        (text, f"#{text[1:300]}{'#' * 700}{text[300:600]}{text[650:-1]}#", 948 / 1650),
        (head + tail, tail + head, 999 / 1000),
        (f"<{head}{tail}>", f"[{head}{head}]", 500 / 1002),
        (head, tail, 0),
    ]
    rows = [
        (i, *pair)
        for i, (left, right, _) in enumerate(cases)
        for pair in [(left, right), (right, left)]
    ]
    df = create_df(spark, "id int, one string, other string", rows)
    result_df = df.select("id", compare_texts("one", "other")["others"][0]["likeness"])
    assert collect_tuples(result_df) == [(i, cases[i][2]) for i, _, _ in rows]


def test_empty_table(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []
