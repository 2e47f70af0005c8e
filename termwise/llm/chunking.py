"""Remove passages duplicated across documents, using content-defined chunking with a gear hash.

The gear hash rolls over a text's bytes as ``hash = 2 * hash + GEAR_TABLE[byte]``, so it only depends on the
last 16 bytes. A chunk starts at each local minimum of the hash within ``radius`` bytes, preferring
word starts. Boundaries therefore depend only on nearby content: an insertion shifts the nearest
boundaries and leaves all other chunks unchanged. Chunks are then deduplicated by digest.

When a word or short line repeats many times in a row, the minimum hash is tied and every period produces a
boundary. Such a run is merged into one chunk, separate from its context, which also matches runs of other lengths.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.llm.batches import slice_text_batches, to_utf8_buffer
from termwise.llm.corpus import select_id_and_text, let
from termwise.operators.joins import broadcast_if_small
from termwise.sources.storage import materialize

GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)

# Chunks exceed this many bytes, except at the ends of a text and between tied hashes, and average twice this size.
DEFAULT_RADIUS = 20

# Shorter duplicates, such as common phrases and licence lines, are kept.
DEFAULT_MIN_BYTES = 100

_HASH_WINDOW = 16
_INSIDE_WORD, _NO_CUT = 1 << 16, 1 << 17
_MAX_INT64 = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame, radius: int = DEFAULT_RADIUS, min_bytes: int = DEFAULT_MIN_BYTES
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_bytes`` and the removed byte ``spans`` for each row.

    A chunk is owned by the lowest ``doc_id`` that contains it. In other documents, every run of duplicate
    chunks totalling at least ``min_bytes`` is removed. Duplicates within a document are kept. Rows that share
    an id count as one document and are not deduplicated against each other; null ids count as one document that
    sorts last. A null text becomes empty. Other columns are ignored, and an empty input returns no rows.
    """
    texts = select_id_and_text(docs).withColumns(
        {"holder": F.coalesce("doc_id", F.lit(_MAX_INT64)), "version": F.hash("text")}
    )
    chunks = texts.drop("doc_id").mapInArrow(
        partial(_extract_chunks, radius=radius, min_bytes=min_bytes),
        "holder bigint, version int, start int, length int, digest bigint",
    )
    doc_id_ranges = chunks.groupBy("digest").agg(
        F.min("holder").alias("owner"), F.max("holder").alias("last")
    )
    # Materializing makes the owners a plain join input, so adaptive query execution can split skewed digests.
    owners = materialize(
        doc_id_ranges.filter("owner < last").select("digest", "owner"), "chunk-owners"
    )
    duplicate_chunks = chunks.join(owners, "digest").filter("holder > owner")
    spans = broadcast_if_small(
        materialize(_merge_duplicate_spans(duplicate_chunks, min_bytes), "passages")
    )

    with_spans = texts.join(spans, ["holder", "version"], "left")
    with_spans = with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    text = F.when(F.size("spans") > 0, _remove_spans()).otherwise(F.col("text"))
    return with_spans.select(
        "doc_id", text.alias("text"), removed_bytes.alias("removed_bytes"), "spans"
    )


def find_chunk_starts(data: np.ndarray, offsets: np.ndarray, radius: int) -> np.ndarray:
    """Return the chunk start offsets in a buffer of concatenated texts. Each text is chunked independently."""
    # Pad the texts with spaces so that neither the rolling hash nor the minimum search crosses a text boundary.
    padding = max(radius, _HASH_WINDOW)
    segment_lengths = np.insert(np.diff(offsets), range(len(offsets)), padding)
    is_text = np.repeat(np.arange(len(segment_lengths)) % 2 == 1, segment_lengths)
    padded = np.full(len(is_text), ord(" "), np.uint8)
    padded[is_text] = data

    hashes = GEAR_TABLE[padded]
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    costs = hashes.astype(np.uint32)
    costs[1:] |= (padded[:-1] > ord(" ")) * np.uint32(_INSIDE_WORD)
    costs[~is_text | (padded & 0xC0 == 0x80)] = _NO_CUT

    window_min, span = costs, 1
    while span < radius:
        step = min(span, radius - span)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        span = span + step
    center_costs = costs[radius:-radius]
    is_start = np.pad(
        (center_costs <= window_min[: -radius - 1])
        & (center_costs <= window_min[radius + 1 :]),
        radius,
    )[is_text]
    is_start[offsets[offsets < len(data)]] = True
    return np.flatnonzero(is_start)


def _hash_chunks(
    data: np.ndarray, offsets: np.ndarray, radius: int, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return chunk start offsets and digests, merging each short-period run into a single chunk.

    A run is hashed only up to the period that reaches ``min_bytes``, since the rest repeats the same passage.
    Long runs therefore match regardless of length, while a word repeated only a few times matches none of them.
    """
    starts = find_chunk_starts(data, offsets, radius)
    raw_bytes = data.tobytes()
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    digest_ends = {}
    is_boundary[starts] = is_boundary[-1] = True
    for start, end, period in _find_periodic_runs(raw_bytes, starts, offsets, radius):
        is_boundary[start:end] = False
        is_boundary[start] = is_boundary[end] = True
        digest_ends[start] = min(
            end, start + period * max(math.ceil(min_bytes / period), 1)
        )
    boundaries = np.flatnonzero(is_boundary)
    chunks = (
        raw_bytes[start : digest_ends.get(start, end)]
        for start, end in pairwise(boundaries.tolist())
    )
    return boundaries[:-1], np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(boundaries) - 1
    )


def _find_periodic_runs(
    raw_bytes: bytes, starts: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, period) for each run: a chunk between tied hashes plus its adjacent copies in the same text."""
    lengths = np.diff(starts, append=len(raw_bytes))
    end = 0
    is_tied = (
        (lengths <= radius)
        & ~np.isin(starts, offsets)
        & ~np.isin(starts + lengths, offsets)
    )
    for start, period in zip(starts[is_tied].tolist(), lengths[is_tied].tolist()):
        if start >= end:
            next_text_index = np.searchsorted(offsets, start, side="right")
            lower_bound = max(end, offsets.item(next_text_index - 1))
            upper_bound = offsets.item(next_text_index)
            pattern = raw_bytes[start : start + period]
            end = start + period
            while raw_bytes.endswith(pattern, lower_bound, start):
                start -= period
            while raw_bytes.startswith(pattern, end, upper_bound):
                end += period
            yield start, end, period


def _extract_chunks(
    batches: Iterable[pa.RecordBatch], radius: int, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, offsets = to_utf8_buffer(batch["text"])
        starts, digests = _hash_chunks(data, offsets, radius, min_bytes)
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        yield pa.record_batch(
            {
                "holder": batch["holder"].take(row_indices),
                "version": batch["version"].take(row_indices),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "length": np.diff(starts, append=len(data)).astype(np.int32),
                "digest": digests.view(np.int64),
            }
        )


def _merge_duplicate_spans(duplicate_chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each text's adjacent duplicate chunks into ``spans``, keeping those of at least ``min_bytes``."""
    text_window = Window.partitionBy("holder", "version").orderBy("start")
    chunks = duplicate_chunks.selectExpr(
        "holder", "version", "start", "start + length AS end"
    ).distinct()
    chunks = chunks.withColumn(
        "opens", ~F.lag("end").over(text_window).eqNullSafe(F.col("start"))
    )
    chunks = chunks.withColumn("run", F.count_if("opens").over(text_window))
    runs = chunks.groupBy("holder", "version", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    return (
        runs.filter(F.col("end") - F.col("start") >= min_bytes)
        .groupBy("holder", "version")
        .agg(spans)
    )


def _remove_spans() -> Column:
    def concat_retained_segments(raw_bytes: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            return F.substring(raw_bytes, start + 1, end - start).cast("string")

        starts = F.array_prepend("spans.end", 0)
        ends = F.array_append("spans.start", F.length(raw_bytes))
        return F.array_join(F.zip_with(starts, ends, extract_segment), "")

    return let(F.col("text").cast("binary"), concat_retained_segments)
