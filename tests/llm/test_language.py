import random

import pytest

from termwise.llm import queries
from termwise.llm.corpus import read_corpus_table
from termwise.llm.language import train_language_model
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import create_df, get_sample_folder, collect_tuples

# Synthetic languages that reuse real language codes. Alphabets in the same family differ by one letter.
ALPHABETS = {
    "es": "aeilmnñ",
    "pt": "aeilmnç",
    "it": "aeilmnz",
    "de": "hkrstuß",
    "nl": "hkrstuj",
    "xx": "жщюя",
}


def generate_sentence(lang, seed, num_words=30):
    return " ".join(generate_words(random.Random(seed), num_words, ALPHABETS[lang]))


def make_labelled_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "lang string, text string", rows))


def predict_languages(spark, model, rows):
    predictions_df = documents(spark, rows).select(
        "doc_id", model.identify("text").alias("found")
    )
    return collect_tuples(predictions_df.select("doc_id", "found.*"))


def test_predicts_family_then_separates_related_languages_pairwise(spark):
    rows = [
        (lang, generate_sentence(lang, seed))
        for lang in ALPHABETS
        for seed in range(60)
    ]
    rows += [*rows[:5], (None, "x"), ("fr", None), ("fr", "12")]
    model = train_language_model(make_labelled_df(spark, rows), sample_rows=280)
    assert model.hierarchy.families == {
        "germanic": ["de", "nl"],
        "romance": ["es", "it", "pt"],
        "xx": ["xx"],
    }
    assert model.weights.shape[1] == 3 + 1 + 3

    texts = [
        *(generate_sentence(lang, 99) for lang in ALPHABETS),
        generate_sentence("de", 0) + " " + generate_sentence("pt", 0, 100_000),
    ]
    predictions = predict_languages(spark, model, enumerate(texts))
    assert [row[2] for row in predictions] == [*ALPHABETS, "pt"] and all(
        0.5 < row[3] <= 1 for row in predictions
    )
    edge_case_predictions = predict_languages(
        spark, model, [(None, None), (1, ""), (1, ""), (2, "12 + ½ 😀")]
    )
    assert [row[1:] for row in edge_case_predictions] == [("und", "und", 0)] * 4


def test_learns_every_label_with_many_classes(spark):
    # Synthetic languages with disjoint three-letter alphabets.
    alphabets = {
        f"x{lang_index:03}": [
            chr(0x4E00 + 67 * lang_index + offset) for offset in range(3)
        ]
        for lang_index in range(230)
    }

    def make_text(lang, seed):
        return " ".join(generate_words(random.Random(seed), 30, alphabets[lang]))

    rows = [(lang, make_text(lang, seed)) for lang in alphabets for seed in range(2)]
    model = train_language_model(make_labelled_df(spark, rows), sample_rows=400)
    assert model.hierarchy.languages == list(alphabets)
    predictions = predict_languages(
        spark, model, enumerate(make_text(lang, 99) for lang in alphabets)
    )
    assert [row[2] for row in predictions] == list(alphabets)


@pytest.mark.parametrize("rows, lang", [([], "und"), ([("en", "the only one")], "en")])
def test_empty_or_single_language_training_set(spark, rows, lang):
    model = train_language_model(make_labelled_df(spark, rows))
    assert (
        predict_languages(spark, model, [(1, "anything")])[0][2] == lang
        and predict_languages(spark, model, []) == []
    )


def test_held_out_accuracy(spark):
    data_dir = get_sample_folder("sf0.1")
    predictions_df = queries.document_languages(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.99
    )
