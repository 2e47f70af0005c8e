"""Toxicity scoring with a weighted lexicon, and training of that lexicon from labelled documents.

Training counts words and stems by label, keeps those that are both far more frequent in toxic
text and statistically significant, and weights each by its log frequency ratio. Contexts in which
a term repeatedly occurs in clean text become exception phrases. Finally, the scores are calibrated.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from termwise.llm.batches import lengths_to_offsets, strings, slice_text_batches
from termwise.llm.corpus import select_id_and_text, repartition_if_small, whole_text
from termwise.llm.lexicon import Lexicon, LexiconMatcher, fold
from termwise.llm.shingles import HASH_MULTIPLIER, build_shingle_sets
from termwise.operators.frames import union_all
from termwise.operators.joins import broadcast_if_few_keys
from termwise.sources.storage import materialize

# Minimum toxic-to-clean frequency ratio of a term, and minimum number of toxic documents that contain it.
_MIN_RATIO = 20
_MIN_DOCUMENTS = 3

_STEM_LENGTHS = range(3, 11)
_MAX_TERM_LENGTH = 40

# A longer term replaces its stem if it retains at least this fraction of the stem's evidence.
_SPECIFIC_SHARE = 0.95

_NUM_MINHASHES = 4


def toxicity_score(text: Column | str, lexicon: Lexicon) -> Column:
    """Score the toxicity of the full ``text`` from 0 to 1. Text with no match, including null or empty text, scores 0."""

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [lexicon.score(matcher.density(fold(text))) for text in strings(texts)],
                pa.float64(),
            )

    return score_batches(whole_text(text))


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores below 0.5, unchanged. Rows are scored independently."""
    return repartition_if_small(docs).filter(toxicity_score("text", lexicon) < 0.5)


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, *, sample_per_label: int = 8_000
) -> Lexicon:
    """Learn a lexicon from the ``text`` column of ``docs`` and the ``toxic`` column of ``labels``, joined on ``doc_id``.

    Up to ``sample_per_label`` documents per label are sampled by hash. Exact and near-duplicates are
    removed from the sample; otherwise every word of a heavily duplicated toxic text would look toxic.
    Null ids and labels are ignored, and an id with both labels is toxic. Unless both labels occur, the
    lexicon is empty and every text scores 0. All terms and exceptions that the sample supports are kept.
    """
    sample = _build_training_sample(docs, labels, sample_per_label)
    word_counts = dict(
        sample.groupBy("toxic").agg(F.sum(F.regexp_count("text", F.lit(" ")))).collect()
    )
    if len(word_counts) < 2:
        return Lexicon({})
    score_terms = partial(
        _score_terms,
        sample,
        toxic_share=word_counts[True] / (word_counts[True] + word_counts[False]),
    )

    # About one in n terms reaches an evidence of log(n) by chance, and the word count is an upper bound on n.
    significant_terms = score_terms(_count_words_and_stems).filter(
        (F.col("toxic_docs") >= _MIN_DOCUMENTS)
        & (F.col("ratio") >= _MIN_RATIO)
        & (F.col("evidence") >= math.log(sum(word_counts.values())))
    )
    lexicon = Lexicon(
        _select_terms(significant_terms.select("term", "ratio", "evidence").collect())
    )

    contexts = score_terms(
        partial(_count_match_contexts, matcher=LexiconMatcher(lexicon))
    )
    benign_contexts = contexts.filter(
        (F.col("clean_docs") >= _MIN_DOCUMENTS) & (F.col("ratio") < _MIN_RATIO / 2)
    )
    exceptions = benign_contexts.select("term").collect()
    return _calibrate_lexicon(
        replace(lexicon, exceptions=frozenset(row.term for row in exceptions)), sample
    )


def _build_training_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``toxic`` and normalized ``text`` for a sample, deduplicated so that no two documents share a MinHash value."""
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    sampled_labels = union_all(
        doc_labels.filter(F.col("toxic") == toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
        for toxic in (True, False)
    )
    labelled_docs = select_id_and_text(docs).join(
        broadcast_if_few_keys(materialize(sampled_labels, "marks")), "doc_id"
    )
    unique_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    schema = "doc_id bigint, toxic boolean, text string, sketch array<bigint>"
    minhashed_docs = materialize(
        unique_docs.mapInArrow(_normalize_and_minhash, schema), "sample"
    )

    hashes = minhashed_docs.select("doc_id", F.explode("sketch").alias("hash"))
    ranked = hashes.withColumn(
        "turn", F.row_number().over(Window.partitionBy("hash").orderBy("doc_id"))
    )
    deduplicated_ids = (
        ranked.groupBy("doc_id")
        .agg(F.max("turn").alias("turn"))
        .filter("turn = 1")
        .select("doc_id")
    )
    deduplicated_ids = broadcast_if_few_keys(materialize(deduplicated_ids, "firsts"))
    return (
        repartition_if_small(minhashed_docs)
        .join(deduplicated_ids, "doc_id")
        .select("toxic", "text")
    )


def _normalize_and_minhash(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        folded = pa.array(map(fold, strings(batch["text"])), pa.string())
        sets = build_shingle_sets(folded, 5)
        permuted = sets.tokens[:, None] * np.cumprod(
            np.full(_NUM_MINHASHES, HASH_MULTIPLIER)
        ).view(np.int64)
        signatures = [
            hashes.min(axis=0) if len(hashes) else []
            for hashes in np.split(permuted, lengths_to_offsets(sets.sizes)[1:-1])
        ]
        columns = [
            batch["doc_id"],
            batch["toxic"],
            folded,
            pa.array(signatures, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["doc_id", "toxic", "text", "sketch"])


def _score_terms(
    sample: DataFrame, terms_of: Callable[[str], Counter], toxic_share: float
) -> DataFrame:
    """Compute each term's document count per label, toxic-to-clean frequency ``ratio`` and log-likelihood ``evidence``."""
    schema = "term string, toxic boolean, docs bigint, uses double"
    partial_counts = sample.mapInArrow(partial(_count_terms, terms_of=terms_of), schema)
    totals = partial_counts.groupBy("term").agg(
        *(
            F.expr(f"sum(if(toxic, {name}, 0)) AS toxic_{name}")
            for name in ("docs", "uses")
        ),
        *(
            F.expr(f"sum(if(toxic, 0, {name})) AS clean_{name}")
            for name in ("docs", "uses")
        ),
    )
    toxic_freq = F.col("toxic_uses")
    clean_freq = F.col("clean_uses")

    def log_likelihood(observed: Column, expected_share: float) -> Column:
        return F.when(
            observed > 0,
            observed * F.log(observed / ((toxic_freq + clean_freq) * expected_share)),
        ).otherwise(0.0)

    ratio = (toxic_freq / toxic_share) / ((clean_freq + 1) / (1 - toxic_share))
    evidence = log_likelihood(toxic_freq, toxic_share) + log_likelihood(
        clean_freq, 1 - toxic_share
    )
    return totals.withColumns({"ratio": ratio, "evidence": evidence})


def _count_terms(
    batches: Iterable[pa.RecordBatch], terms_of: Callable[[str], Counter]
) -> Iterator[pa.RecordBatch]:
    """Count terms by label in each batch. Per-document counts are log-scaled so that no single text can qualify a term."""
    for batch in slice_text_batches(batches):
        doc_term_counts = [terms_of(text) for text in strings(batch["text"])]
        frequencies = pa.table(
            {
                "term": pa.array(
                    [term for terms in doc_term_counts for term in terms], pa.string()
                ),
                "toxic": np.repeat(
                    batch["toxic"].to_numpy(zero_copy_only=False),
                    list(map(len, doc_term_counts)),
                ),
                "uses": np.log2(
                    [
                        count + 1.0
                        for terms in doc_term_counts
                        for count in terms.values()
                    ]
                ),
            }
        )
        totals = frequencies.group_by(["term", "toxic"], use_threads=False).aggregate(
            [("uses", "count"), ("uses", "sum")]
        )
        yield from totals.rename_columns(
            {"uses_count": "docs", "uses_sum": "uses"}
        ).to_batches()


def _count_words_and_stems(folded: str) -> Counter:
    """Count words and their stems (proper prefixes). A stem that is benign as a whole word later becomes an exception."""
    words = [word for word in folded.split() if len(word) <= _MAX_TERM_LENGTH]
    return Counter(
        words
        + [
            f"{word[:length]}*"
            for length in _STEM_LENGTHS
            for word in words
            if len(word) > length
        ]
    )


def _count_match_contexts(folded: str, matcher: LexiconMatcher) -> Counter:
    """Count each matched word and the bigrams it forms with the previous and next words."""
    phrases = Counter()
    for start, _ in matcher.matches(folded):
        end = folded.index(" ", start + 1)
        prev_start = max(folded.rfind(" ", 0, start), 0)
        next_end = max(folded.find(" ", end + 1), end)
        phrases.update(
            {
                folded[start:end].strip(),
                folded[prev_start:end].strip(),
                folded[start:next_end].strip(),
            }
        )
    return phrases


def _select_terms(candidates: list[Row]) -> dict[str, float]:
    """Greedily select ``candidates`` by evidence so that no word matches two terms, and return their weights."""

    def get_covering_terms(term: str) -> set[str]:
        return {
            term,
            *(
                f"{term[:length]}*"
                for length in _STEM_LENGTHS
                if length <= len(term.rstrip("*"))
            ),
        }

    ranked = sorted(candidates, key=lambda row: (-row.evidence, row.term))
    covered_by = defaultdict(list)
    for row in ranked:
        for stem in get_covering_terms(row.term):
            covered_by[stem].append(row)

    weights, excluded = {}, set()
    for candidate in ranked:
        if candidate.term not in excluded:
            min_evidence = _SPECIFIC_SHARE * candidate.evidence
            eligible = (
                row
                for row in covered_by[candidate.term]
                if row.evidence >= min_evidence and row.term not in excluded
            )
            best = max(
                eligible,
                key=lambda row: (len(row.term.rstrip("*")), not row.term.endswith("*")),
            )
            weights[best.term] = round(math.log(best.ratio), 6)
            excluded.update(
                get_covering_terms(best.term),
                (row.term for row in covered_by[best.term]),
            )
    return weights


def _calibrate_lexicon(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Fit the midpoint and steepness by lightly L2-regularized logistic regression of the label on log match density."""

    @F.arrow_udf("double")
    def match_density(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(LexiconMatcher(lexicon).density, strings(texts)), pa.float64()
        )

    scored = sample.select("toxic", match_density("text").alias("density")).toArrow()
    densities = scored["density"].to_numpy()
    is_toxic = scored["toxic"].to_numpy()
    if not densities[is_toxic].any():
        return lexicon
    # Texts with no match are clipped to a density well below the median for toxic texts.
    median_density = np.median(densities[is_toxic & (densities > 0)])
    features = np.column_stack(
        [np.ones(len(is_toxic)), np.log(np.maximum(densities / median_density, 1 / 64))]
    )
    coefficients = np.zeros(2)
    penalty = 0.1 * np.eye(2)
    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        hessian = (
            features.T @ (features * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        coefficients += np.linalg.solve(
            hessian, features.T @ (is_toxic - probabilities) - penalty @ coefficients
        )
    intercept = coefficients[0]
    steepness = max(coefficients[1], 0.5)
    return replace(
        lexicon,
        midpoint=round(median_density * math.exp(-intercept / steepness), 9),
        steepness=round(steepness, 6),
    )
