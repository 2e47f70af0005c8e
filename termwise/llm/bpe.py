"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

``aggregate`` applies merges to the bytes of a word, lowest rank first, reading the ranks from a
constant map. Each distinct word that repeats in the corpus is encoded once and cached in a
size-bounded broadcast lookup table. All other words are encoded inline. Python only handles
pre-tokenization and lookups; it never applies merges. Only word counts are shuffled.
"""

import base64
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.llm.batches import (
    to_binary_array,
    to_list_array,
    release_memory,
    slice_text_batches,
    to_utf8_buffer,
)
from termwise.llm.corpus import select_id_and_text, let, json_literal
from termwise.operators.frames import repartition_small_scan
from termwise.sources.storage import materialize

# Pre-tokenization pattern for the rank files: contractions, and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Word count and word length limits for the broadcast lookup table: about 40 MB, or 180 MB in the worst case.
MAX_LOOKUP_WORDS = 1 << 20
_MAX_LOOKUP_WORD_BYTES = 32

# At or above this length, merging one pair at a time costs more than rewriting the word once per rank.
_LONG_WORD_THRESHOLD = 1024

_NO_MERGE_RANK = 2**31 - 1
_SLICE_BYTES = 4 << 20


class Vocabulary:
    """A trained byte-level BPE vocabulary. A piece's rank is both its token id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if {ranks.get(bytes([byte])) for byte in range(256)} != set(range(256)):
            raise ValueError(
                "A byte-level vocabulary must start with the 256 single bytes"
            )
        self.ranks = dict(ranks)
        self.id_mask = (1 << max(ranks.values()).bit_length()) - 1

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Read a rank file (a base64 piece and its rank per line) from ``directory`` (default ``$TOKENIZER_DIR``)."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(piece): int(rank)
                for piece, rank in map(bytes.split, filter(None, lines))
            }
        )

    @cached_property
    def pieces(self) -> Column:
        """A literal array of the binary pieces, indexed by token id."""
        pieces_by_id = {
            rank: base64.b64encode(piece).decode() for piece, rank in self.ranks.items()
        }
        return json_literal(
            [pieces_by_id.get(rank) for rank in range(max(pieces_by_id) + 1)],
            "array<binary>",
        )

    @cached_property
    def byte_tokens(self) -> Column:
        """A literal array of the token ids of the 256 bytes."""
        return json_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )

    @cached_property
    def merge_ranks(self) -> pa.Table:
        """A single-row table that maps each token pair to the rank of the merged piece.

        Spark map lookups are linear scans, so pairs are hashed into an array of small maps. The bucket
        and left token determine the right token, so the left token alone is the key. A trained piece
        is always merged from lower-ranked pieces, so other splits are omitted.
        """
        buckets = [{} for _ in range(self.id_mask + 1)]
        for piece, rank in self.ranks.items():
            for split_pos in range(1, len(piece)):
                left = self.ranks.get(piece[:split_pos])
                right = self.ranks.get(piece[split_pos:])
                if left is not None and right is not None and max(left, right) < rank:
                    buckets[((left << 6) ^ right) & self.id_mask][left] = rank
        arrow_type = pa.list_(pa.map_(pa.int32(), pa.int32()))
        return pa.table(
            {
                "merge_ranks": pa.array(
                    [[bucket or None for bucket in buckets]], arrow_type
                )
            }
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_lookup_words: int = MAX_LOOKUP_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of ``text``, encoding each word independently with no special tokens.

    Returns one row per input row, even for null or duplicate ids, and ignores other columns.
    Null or empty text produces no tokens. Rank ties are broken by merging the leftmost pair first.
    Words of any length are encoded exactly. ``max_lookup_words`` trades memory for speed and has no
    effect on the result.
    """
    texts_df = select_id_and_text(docs)
    frequent_words_df = repartition_small_scan(
        _find_frequent_words(texts_df, max_lookup_words)
    )
    lookup_df = _with_token_ids(
        frequent_words_df, vocabulary, lambda encode_word: encode_word(F.col("word"))
    )
    table = docs.sparkSession.sparkContext.broadcast(lookup_df.toArrow())
    release_memory()
    parts_df = texts_df.mapInArrow(
        partial(_look_up_words, table=table),
        "doc_id bigint, parts array<struct<word: binary, ids: array<int>>>",
    )

    def encode_parts(encode_word: Callable[[Column], Column]) -> Column:
        def encode_part(part: Column) -> Column:
            return F.when(part["word"].isNull(), part["ids"]).otherwise(
                encode_word(part["word"])
            )

        return F.flatten(F.transform("parts", encode_part))

    return _with_token_ids(parts_df, vocabulary, encode_parts).select("doc_id", "ids")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ``ids`` to bytes, or null if ``ids`` is null. A null or unknown id decodes to U+FFFD."""
    # Casting between binary and string preserves the bytes, and only strings can be joined in linear time.
    pieces = F.transform(
        ids, lambda token: F.get(vocabulary.pieces, token).cast("string")
    )
    return F.array_join(pieces, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


class _BpeMerger:
    """Builds the ``aggregate`` expression that applies BPE merges to one word in rank order.

    The merge state holds the word's tokens as ``ids``, the merge rank of each token with its
    predecessor as ``ranks``, and the lowest of those ranks as ``best``.
    """

    def __init__(self, vocabulary: Vocabulary, merge_ranks: Column):
        self.vocabulary = vocabulary
        self.merge_ranks = merge_ranks

    def fold(self, word: Column) -> Column:
        def get_byte_token(position: Column) -> Column:
            return self.vocabulary.byte_tokens[
                F.ascii(F.decode(F.substring(word, position, 1), "ISO-8859-1"))
            ]

        def merge_step(state: Column, _: Column) -> Column:
            return (
                F.when(state["best"] == _NO_MERGE_RANK, state)
                .when(
                    F.size(state["ids"]) < _LONG_WORD_THRESHOLD,
                    self._merge_first(state),
                )
                .otherwise(self._merge_all(state))
            )

        # aggregate cannot exit early and copies its state at every step, so steps run in blocks
        # that are skipped once a long word is fully merged.
        def merge_block(state: Column, _: Column) -> Column:
            iterations = F.slice(state["ids"], 2, _LONG_WORD_THRESHOLD)
            return F.when(state["best"] == _NO_MERGE_RANK, state).otherwise(
                F.aggregate(iterations, state, merge_step)
            )

        initial_state = let(
            F.transform(F.sequence(F.lit(1), F.length(word)), get_byte_token),
            self._ranked,
        )
        blocks = F.sequence(F.lit(1), F.length(word), F.lit(_LONG_WORD_THRESHOLD))
        return F.aggregate(
            blocks, initial_state, merge_block, lambda final_state: final_state["ids"]
        )

    def _rank(self, left: Column, right: Column) -> Column:
        bucket = (
            F.shiftleft(left, 6).bitwiseXOR(right).bitwiseAND(self.vocabulary.id_mask)
        )
        return F.coalesce(self.merge_ranks[bucket][left], F.lit(_NO_MERGE_RANK))

    def _ranked(self, ids: Column) -> Column:
        return _build_merge_state(
            ids,
            F.transform(
                ids, lambda token, index: self._rank(F.get(ids, index - 1), token)
            ),
        )

    def _merge_first(self, state: Column) -> Column:
        """Merge the leftmost lowest-ranked pair. Only the two adjacent pairs need their ranks recomputed."""
        ids = state["ids"]
        ranks = state["ranks"]
        best = state["best"]

        def merge_at(right_index: Column) -> Column:
            def splice(values: Column, *replacements: Column) -> Column:
                suffix = F.slice(
                    values, right_index + (1 + len(replacements)), _LONG_WORD_THRESHOLD
                )
                return F.flatten(
                    F.array(
                        F.slice(values, 1, right_index - 1),
                        F.array(*replacements),
                        suffix,
                    )
                )

            new_ranks = self._rank(F.get(ids, right_index - 2), best), self._rank(
                best, F.get(ids, right_index + 1)
            )
            return _build_merge_state(splice(ids, best), splice(ranks, *new_ranks))

        return let(_best_merge_index(state), merge_at)

    def _merge_all(self, state: Column) -> Column:
        """Merge all occurrences of the lowest-ranked pair, left to right.

        This is equivalent to merging one at a time, because a piece never has a lower rank than its parts.
        """

        def serialize(tokens: Column) -> Column:
            return F.concat(
                F.lit("<"), F.array_join(tokens.cast("array<string>"), "><"), F.lit(">")
            )

        pair = F.slice(state["ids"], _best_merge_index(state), 2)
        rewritten = F.replace(
            serialize(state["ids"]), serialize(pair), serialize(F.array(state["best"]))
        )
        return let(
            F.regexp_extract_all(rewritten, F.lit(r"\d+"), 0).cast("array<int>"),
            self._ranked,
        )


def _build_merge_state(ids: Column, ranks: Column) -> Column:
    return let(
        ranks,
        lambda arr: F.struct(
            ids.alias("ids"), arr.alias("ranks"), F.array_min(arr).alias("best")
        ),
    )


def _best_merge_index(state: Column) -> Column:
    # Inside a lambda, array_position exits its search by throwing an exception, which is slower than a whole merge.
    return F.array_min(
        F.transform(
            state["ranks"], lambda rank, index: F.when(rank == state["best"], index)
        )
    )


def _with_token_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    build_ids: Callable[[Callable[[Column], Column]], Column],
) -> DataFrame:
    """Add an ``ids`` column built by ``build_ids``, which receives the function that encodes one word.

    The rank map is bound to a single variable, so each task holds only one copy. It comes from a
    scalar subquery because a literal would add megabytes to every plan description, and Spark
    retains those for its last thousand queries.
    """
    merge_ranks = df.sparkSession.createDataFrame(vocabulary.merge_ranks).scalar()
    ids = let(
        F.col("merge_ranks"),
        lambda ranks: build_ids(_BpeMerger(vocabulary, ranks).fold),
    )
    return df.withColumn("merge_ranks", merge_ranks).select(
        *df.columns, ids.alias("ids")
    )


def _find_frequent_words(texts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` short words that occur more than once, preferring the most frequent."""
    counts = texts_df.select("text").mapInArrow(
        _count_words, "word binary, uses bigint"
    )
    totals = (
        counts.filter(F.length("word") <= _MAX_LOOKUP_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    # Sixteen log-scale bands per doubling limit the histogram to about a thousand rows.
    banded = materialize(
        totals.filter("uses > 1").selectExpr("word", "int(16 * log2(uses)) AS band"),
        "words",
    )
    for band, word_count in sorted(
        banded.groupBy("band").count().collect(), reverse=True
    ):
        limit -= word_count
        if limit < 0:
            return banded.filter(F.col("band") > band).select("word")
    return banded.select("word")


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the word index of each occurrence, and each text's offset into those indices.

    A word never contains a space after a visible character. Texts are first split at such spaces, so
    the regex only has to run on the distinct segments.
    """
    data, offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, boundaries).dictionary_encode()

    matches = _split_segments(segments.dictionary.cast(pa.string()))
    words = matches.flatten().cast(pa.binary()).dictionary_encode()
    indices_by_segment = pa.ListArray.from_arrays(matches.offsets, words.indices).take(
        segments.indices
    )
    text_offsets = indices_by_segment.offsets.to_numpy()[
        np.searchsorted(boundaries, offsets)
    ]
    return words.dictionary, indices_by_segment.values.to_numpy(), text_offsets


def _split_segments(segments: pa.Array) -> pa.ListArray:
    """Return the split pattern's matches per segment. Most are a single word, which Arrow detects much faster."""
    is_word = pc.match_substring_regex(segments, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    find_words = partial(regex.compile(SPLIT_PATTERN).findall, concurrent=False)
    other_segments = segments.filter(~is_word).to_numpy(zero_copy_only=False)
    matches = pa.array(
        map(find_words, other_segments), pa.list_(pa.string()), size=len(other_segments)
    )
    single_words = to_list_array(segments.filter(is_word), np.ones(is_word.sum(), int))
    indices = (
        np.where(is_word, len(other_segments) + np.cumsum(is_word), np.cumsum(~is_word))
        - 1
    )
    return pa.concat_arrays([matches, single_words]).take(indices)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, word_indices, _ = _pretokenize(batch["text"])
        return pa.record_batch(
            {"word": words, "uses": np.bincount(word_indices, minlength=len(words))}
        )

    return map(count_batch, slice_text_batches(batches, _SLICE_BYTES))


def _look_up_words(
    batches: Iterable[pa.RecordBatch], table: Broadcast
) -> Iterator[pa.RecordBatch]:
    return (
        _split_into_parts(batch, table.value)
        for batch in slice_text_batches(batches, _SLICE_BYTES)
    )


def _split_into_parts(batch: pa.RecordBatch, table: pa.Table) -> pa.RecordBatch:
    """Split each text into ``parts``: the ``ids`` of a run of words found in ``table``, or an unmatched ``word``."""
    words, word_indices, text_offsets = _pretokenize(batch["text"])
    # Hash the slice's words and probe with the lookup table, which is cheaper than rehashing the table per slice.
    hits = pc.index_in(table["word"], words)
    hit_indices = pc.inverse_permutation(
        hits.drop_null().combine_chunks(), max_index=len(words)
    )[:-1]
    ids = (
        table["ids"]
        .filter(hits.is_valid())
        .combine_chunks()
        .take(hit_indices)
        .take(word_indices)
    )
    is_miss = hit_indices.is_null().to_numpy(zero_copy_only=False)[word_indices]

    is_boundary = np.append(is_miss, True) | np.append(True, is_miss)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    part_words = words.take(
        pa.array(word_indices[boundaries[:-1]], mask=~is_miss[boundaries[:-1]])
    )
    part_ids = pa.ListArray.from_arrays(ids.offsets.take(boundaries), ids.values)
    parts = pa.StructArray.from_arrays([part_words, part_ids], ["word", "ids"])
    parts_per_text = np.diff(np.searchsorted(boundaries, text_offsets))
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "parts": to_list_array(parts, parts_per_text)}
    )
