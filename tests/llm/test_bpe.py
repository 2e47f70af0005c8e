import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from termwise.llm import bpe, queries
from tests.llm.support import documents, generate_text
from tests.support import create_df, read_rows, get_sample_folder, collect_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("table_words", [0, bpe.MAX_LOOKUP_WORDS])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids, table_words
):
    rng = random.Random(0)
    alphabet = " \t\n\r\x00\x1c\x85\xa0 'stdAé1٣½世😀́.\U0001e4d0"
    texts = [
        *(
            None,
            "",
            " ",
            "it's I'LL we're  'twas",
            "a  b \n\n c   ",
            "<|endoftext|>",
            "aaaaaaa",
            generate_text(1, 30_000),
        ),
        *(
            "a" * 100_001,
            " " * 3000 + "x",
            "ab" * 700 + "a",
            "".join(rng.choices("etaoin世界", k=1500)),
        ),
        *("".join(rng.choices(alphabet, k=30)) for _ in range(400)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, table_words)
    actual = collect_tuples(
        encoded_df.withColumn("decoded", bpe.decode(F.col("ids"), vocabulary))
    )
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert actual == sorted(expected, key=lambda row: -1 if row[0] is None else row[0])


def test_every_vocabulary_token_matches_tiktoken(spark, vocabulary, expected_ids):
    rows = [
        (rank, token.decode(errors="ignore"))
        for token, rank in vocabulary.ranks.items()
    ]
    actual = collect_tuples(bpe.encode(documents(spark, rows), vocabulary))
    assert actual == sorted((rank, expected_ids(text)) for rank, text in rows)


def test_query_digests_match_tiktoken(spark, expected_ids):
    data_dir = get_sample_folder("sf0.001")
    expected = [
        (
            row["doc_id"],
            len(ids := expected_ids(row["text"])),
            sha256(",".join(map(str, ids))),
            sha256(row["text"]),
        )
        for row in read_rows(data_dir, "documents", "doc_id")
    ]
    assert collect_tuples(queries.bpe_round_trip(spark, data_dir)) == expected


def test_unknown_ids_decode_to_the_replacement_character(spark, vocabulary):
    df = create_df(
        spark,
        "ids array<int>",
        [([vocabulary.ranks[b"\xff"], -1, 10**6, None],), (None,)],
    )
    assert collect_tuples(df.select(bpe.decode(F.col("ids"), vocabulary))) == [
        (None,),
        (b"\xff" + "�".encode() * 3,),
    ]


def test_empty_table(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_rank_map_is_not_inlined_in_plan_or_copied_into_rows(spark, vocabulary, capsys):
    bpe.encode(documents(spark, [(1, "one word, one plan")]), vocabulary).explain()
    plan = capsys.readouterr().out
    assert len(plan) < 50_000
    assert "AS merge_ranks" not in plan
