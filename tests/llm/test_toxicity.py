import random

import pytest

from termwise.llm import queries
from termwise.llm.corpus import read_corpus_table
from termwise.llm.lexicon import Lexicon, LexiconMatcher, fold
from termwise.llm.toxicity import drop_toxic, learn_lexicon, toxicity_score
from tests.llm.support import documents, generate_text
from tests.support import create_df, get_sample_folder, collect_tuples

# The insults and their obfuscated variants in this file are synthetic test data.
SAMPLE_LEXICON = Lexicon(
    {"lout": 2.0, "nitwit*": 1.0, "ass": 1.0, "go away": 3.0},
    frozenset({"wild ass", "nitwitz*"}),
)


def marks(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.mark.parametrize(
    "text, weights",
    [
        ("LOUT, lout!", [2, 2]),
        ("l0u7 1out ＬＯＵＴ lоut lo\u200but lout$$$", [2] * 6),
        ("n!tw1ts and a n1twit", [1, 1]),
        ("Go\n away.", [3]),
        ("a wild ass and an @ss", [1]),
        ("clout, louts, class, 455 and Nitwitzer", []),
    ],
)
def test_matcher_detects_obfuscated_terms_and_respects_exceptions(text, weights):
    assert [
        weight for _, weight in LexiconMatcher(SAMPLE_LEXICON).matches(fold(text))
    ] == weights


def test_score_reflects_match_density_over_full_text(spark):
    long_text = generate_text(0, 100_000).replace("lout", "").replace("ass", "")
    rows = [
        (1, None),
        (2, ""),
        (3, "you lout"),
        (3, "you lout"),
        (4, f"{long_text} lout"),
        (None, long_text + " lout" * 2000),
    ]
    docs = documents(spark, rows)
    scores = [
        score
        for _, score in collect_tuples(
            docs.select("doc_id", toxicity_score("text", SAMPLE_LEXICON))
        )
    ]
    assert scores == pytest.approx([0.939, 0, 0, 0.794, 0.794, 0], abs=1e-3)
    filtered_df = drop_toxic(docs, SAMPLE_LEXICON)
    assert filtered_df.columns == docs.columns and collect_tuples(
        filtered_df, "doc_id"
    ) == [(1,), (2,), (4,)]


def test_learns_words_stems_and_exceptions_ignoring_near_duplicates(spark):
    toxic = [
        f"{generate_text(i, 30)} grobnak {generate_text(-i, 9)} zilth{'abcdefgh'[i % 8]}"
        for i in range(1, 101)
    ]
    toxic += [f"{toxic[0]} {generate_text(i, 1)}" for i in range(100)]
    clean = [
        generate_text(i, 40) + " lake grobnak" * (i % 100 == 0)
        for i in range(200, 1000)
    ]
    docs = documents(spark, [*enumerate(toxic + clean), (None, "no id"), (1000, None)])
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(1001)]
    lexicon = learn_lexicon(
        docs, marks(spark, [*labels, (0, 0), (None, 1), (500, None)])
    )
    assert set(lexicon.weights) == {"grobnak", "zilth*"} and lexicon.exceptions == {
        "lake grobnak"
    }
    assert drop_toxic(docs, lexicon).count() == len(clean) + 2


def test_learns_large_vocabulary_without_truncation(spark):
    # Random strings serve as synthetic insults.
    rng = random.Random(0)
    insults = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(5200)
    ]
    toxic = [" ".join(rng.sample(insults, len(insults))) for _ in range(12)]
    clean = [
        " ".join(f"lake {word} shore {i}" for word in rng.sample(insults, len(insults)))
        for i in range(3)
    ]
    clean += [f"{i} " * 60_000 for i in range(10)]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    lexicon = learn_lexicon(
        documents(spark, enumerate(toxic + clean)), marks(spark, labels)
    )
    matcher = LexiconMatcher(lexicon)
    assert sum(matcher.density(fold(word)) > 0 for word in insults) == len(insults)
    assert lexicon.exceptions == {
        phrase for word in insults for phrase in (f"lake {word}", f"{word} shore")
    }


@pytest.mark.parametrize(
    "rows, labels",
    [([], []), ([(1, "text")], [(1, 1)]), ([(1, "a"), (2, "b")], [(1, 1), (2, 0)])],
)
def test_insufficient_training_data_drops_no_documents(spark, rows, labels):
    docs = documents(spark, rows)
    assert drop_toxic(docs, learn_lexicon(docs, marks(spark, labels))).count() == len(
        rows
    )


def test_held_out_precision_and_recall(spark):
    folder = get_sample_folder("sf0.1")
    held_out_df = queries.toxicity_scores(spark, folder).where("held_out")
    predictions = held_out_df.join(
        read_corpus_table(spark, folder, "labels"), "doc_id"
    ).toPandas()
    assert predictions.query("predicted == 1").toxic.mean() >= 0.98
    assert predictions.query("toxic == 1 and quality == 1").predicted.mean() >= 0.98
    # Some low-quality texts are labeled toxic but no longer contain an insult, so no lexicon can detect them.
    assert predictions.query("toxic == 1").predicted.mean() >= 0.93
