"""Hierarchical language identification: predict the family, then the language within it.

All classifiers are linear support vector machines (SVMs) over hashed byte n-grams of the whole
text. Families are classified one-vs-rest. Closely related languages are harder to separate, so
languages within a family are classified one-vs-one, and the language with the most votes wins.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.llm.batches import to_list_array, split_by_weight, to_utf8_buffer
from termwise.llm.corpus import json_literal, whole_text
from termwise.session import get_shuffle_partitions
from termwise.sources.storage import materialize

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label forms its own family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_SLICE_CELLS = 1 << 19

# Training hyperparameters: the penalty for a margin violation (C) and the number of passes over the sample.
_SVM_COST = 4.0
_EPOCHS = 15

# Scales a margin when converting it to a confidence; a text exactly on the margin gets 0.95.
_CONFIDENCE_SCALE = 3.0


@dataclass(frozen=True)
class Hierarchy:
    """The model's languages grouped by family, and the binary classifiers needed to separate them."""

    families: Mapping[str, Sequence[str]]

    @classmethod
    def of(
        cls, languages: Iterable[str], families: Mapping[str, Sequence[str]]
    ) -> "Hierarchy":
        family_by_language = {
            language: family
            for family, members in families.items()
            for language in members
        }
        languages_by_family = {}
        for language in sorted(languages):
            languages_by_family.setdefault(
                family_by_language.get(language, language), []
            ).append(language)
        return cls(languages_by_family)

    @property
    def languages(self) -> list[str]:
        return [language for members in self.families.values() for language in members]

    @property
    def duels(self) -> list[tuple[str, str]]:
        return [
            pair
            for members in self.families.values()
            for pair in combinations(members, 2)
        ]

    def sides(self, language: str) -> list[int]:
        """Return the label of ``language`` per classifier, families first: 1 positive, -1 negative, 0 unused."""
        pair_labels = [
            (language == first) - (language == second) for first, second in self.duels
        ]
        return [
            1 if language in members else -1 for members in self.families.values()
        ] + pair_labels

    def decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Predict each row's family, language and confidence. Tied votes are broken by margin, then by name."""
        num_families = len(self.families)
        labels = np.array([self.sides(language) for language in self.languages])
        family = margins[:, :num_families].argmax(axis=1)
        pair_margins = margins[:, num_families:]
        votes = np.sign(pair_margins) @ labels[:, num_families:].T + 0.4 * np.tanh(
            pair_margins @ labels[:, num_families:].T
        )
        language = np.where(labels[:, family].T > 0, votes, -np.inf).argmax(axis=1)
        min_margin = np.where(
            labels[language] != 0, margins * labels[language], np.inf
        ).min(axis=1)
        confidence = 0.5 + 0.5 * np.tanh(_CONFIDENCE_SCALE * min_margin / 2)
        return (
            np.array(list(self.families), object)[family],
            np.array(self.languages, object)[language],
            confidence,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language hierarchy and its SVM ``weights``, with one column per classifier."""

    hierarchy: Hierarchy
    weights: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct column of ``family``, ``lang`` and a ``score`` from 0 to 1, based on the whole ``text``.

        The fields are ``und``, ``und`` and 0 if the text is null or has no letters, or the model has no languages.
        """

        @F.arrow_udf("struct<family: string, lang: string, score: double>")
        def predict_languages(texts: pa.Array) -> pa.Array:
            family, language = np.full((2, len(texts)), UNDETERMINED, object)
            score = np.zeros(len(texts))
            if self.hierarchy.families:
                margins = np.vstack(
                    [features @ self.weights for features in _extract_features(texts)]
                )
                has_letter = _has_letter(texts)
                family[has_letter], language[has_letter], score[has_letter] = (
                    self.hierarchy.decide(margins[has_letter])
                )
            return pa.StructArray.from_arrays(
                [family, language, score], ["family", "lang", "score"]
            )

        return predict_languages(whole_text(text))


def train_language_model(
    docs: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    sample_rows: int = 8_000,
    min_quota: int = 40,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of ``sample_rows`` documents, split evenly across languages.

    Each language's quota is at least ``min_quota``, so the sample grows when there are many languages. Rows
    are sampled and deduplicated by a hash of the text. Rows with a null ``lang`` or no letters are
    ignored. The classifiers are trained in parallel, each within a single task.
    """
    labelled_df = docs.select("lang", "text").filter("lang IS NOT NULL")
    counts = dict(labelled_df.groupBy("lang").count().collect())
    quota = max(sample_rows // max(len(counts), 1), min_quota)
    sample_df = materialize(_sample_features(labelled_df, counts, quota), "features")
    hierarchy = Hierarchy.of(
        (row.lang for row in sample_df.select("lang").distinct().collect()), families
    )
    if not hierarchy.families:
        return LanguageModel(hierarchy, np.zeros((_NUM_FEATURES, 0), np.float32))

    labels = _lookup_by_language(
        {language: hierarchy.sides(language) for language in hierarchy.languages},
        "array<int>",
    )
    examples_df = sample_df.select(
        "*", F.posexplode(labels).alias("machine", "side")
    ).filter("side != 0")
    by_classifier = examples_df.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "machine"
    ).groupBy("machine")
    fitted = (
        by_classifier.applyInArrow(_train_svm, "machine int, weights array<float>")
        .toArrow()
        .sort_by("machine")
    )
    return LanguageModel(
        hierarchy,
        pc.list_flatten(fitted["weights"])
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .T.copy(),
    )


def _lookup_by_language(
    values_by_language: Mapping[str, object], value_type: str
) -> Column:
    return json_literal(values_by_language, f"map<string, {value_type}>")[F.col("lang")]


def _sample_features(
    labelled_df: DataFrame, counts: Mapping[str, int], quota: int
) -> DataFrame:
    """Return sparse features for up to ``quota`` texts per language, downsampling before the shuffle."""
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    downsampled_df = hashed_df.filter(
        F.col("draw") * _lookup_by_language(counts, "double") <= 1.5 * quota
    ).dropDuplicates(["lang", "draw"])
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_df = downsampled_df.withColumn("turn", row_number).filter(
        F.col("turn") <= quota
    )
    parallelism = labelled_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = sample_df.select(
        "lang", "turn", whole_text("text").alias("text")
    ).repartition(parallelism)
    return repartitioned_df.mapInArrow(
        _extract_sparse_features,
        "lang string, turn int, places array<smallint>, amounts array<float>",
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of unit feature vectors: the square roots of each text's hashed byte n-gram frequencies."""
    for start, stop in split_by_weight(
        pc.binary_length(texts).to_numpy() + _NUM_FEATURES, _SLICE_CELLS
    ):
        data, offsets = to_utf8_buffer(pc.utf8_lower(texts[start:stop]))
        # Pad each text with spaces to mark its boundaries and prevent n-grams from spanning two texts.
        padded = np.insert(data, np.repeat(offsets, _MAX_NGRAM_LENGTH - 1), ord(" "))
        lengths = np.diff(offsets) + _MAX_NGRAM_LENGTH - 1
        row_offsets = np.repeat(
            np.arange(stop - start, dtype=np.uint32) << _FEATURE_BITS, lengths
        )
        hashes = np.zeros(len(row_offsets), np.uint32)
        flat_indices = np.empty((_MAX_NGRAM_LENGTH, len(row_offsets)), np.intp)
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes + padded[shift : shift + len(row_offsets)]) * np.uint32(
                0x9E3779B1
            )
            flat_indices[shift] = row_offsets | hashes >> (32 - _FEATURE_BITS)
        counts = np.bincount(
            flat_indices.ravel(), minlength=len(lengths) * _NUM_FEATURES
        ).reshape(-1, _NUM_FEATURES)
        yield np.sqrt(
            np.divide(counts, _MAX_NGRAM_LENGTH * lengths[:, None], dtype=np.float32)
        )


def _extract_sparse_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.filter(_has_letter(batch["text"]))
        for features in _extract_features(rows["text"]):
            chunk = rows.slice(0, len(features))
            rows = rows.slice(len(features))
            nonzero = np.nonzero(features)
            sizes = np.count_nonzero(features, axis=1)
            indices = to_list_array(nonzero[1].astype(np.int16), sizes)
            values = to_list_array(features[nonzero], sizes)
            yield pa.record_batch(
                {
                    "lang": chunk["lang"],
                    "turn": chunk["turn"],
                    "places": indices,
                    "amounts": values,
                }
            )


def _train_svm(examples: pa.Table) -> pa.Table:
    """Train a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., ICML 2008)."""
    examples = examples.sort_by([("turn", "ascending"), ("lang", "ascending")])
    indices, values, labels = (
        examples[name].to_numpy() for name in ("places", "amounts", "side")
    )
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(labels)):
            dual = min(
                max(
                    duals[row]
                    + 1
                    - labels[row] * (weights[indices[row]] @ values[row]),
                    0,
                ),
                _SVM_COST,
            )
            if dual != duals[row]:
                weights[indices[row]] += (dual - duals[row]) * labels[row] * values[row]
                duals[row] = dual
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": to_list_array(weights, [_NUM_FEATURES]),
        }
    )
