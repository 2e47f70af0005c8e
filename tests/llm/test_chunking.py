import math
import random
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
import pytest

from termwise.llm import queries
from termwise.llm.batches import to_utf8_buffer
from termwise.llm.chunking import (
    GEAR_TABLE,
    DEFAULT_MIN_BYTES,
    DEFAULT_RADIUS,
    find_chunk_starts,
    remove_repeated_passages,
)
from tests.llm.support import documents, generate_text
from tests.support import read_rows, get_sample_folder, collect_tuples


def chunk_with_rolling_hash(text):
    """Split one text into chunks, updating the rolling hash one byte at a time."""
    data, rolling_hash, prev_byte, costs = text.encode(), 0, 32, []
    for byte in b" " * 16 + data:
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        costs.append((2, 0) if byte & 0xC0 == 0x80 else (prev_byte > 32, rolling_hash))
        prev_byte = byte
    costs = [(2, 0)] * DEFAULT_RADIUS + costs[16:] + [(2, 0)] * DEFAULT_RADIUS
    windows = (costs[i : i + 2 * DEFAULT_RADIUS + 1] for i in range(len(data)))
    starts = [
        i
        for i, window in enumerate(windows)
        if i == 0 or window[DEFAULT_RADIUS] == min(window)
    ]
    return [data[start:end] for start, end in pairwise([*starts, len(data)])]


def merge_periodic_chunks(text):
    """Return (deduplication key, chunk) pairs, merging each run of a short repeating pattern into one chunk."""
    data, boundaries, key_lengths, run_end = (
        text.encode(),
        set(accumulate(map(len, chunk_with_rolling_hash(text)), initial=0)),
        {},
        0,
    )
    for start, stop in pairwise(sorted(boundaries)[1:-1]):
        unit = data[start:stop]
        if start >= run_end and len(unit) <= DEFAULT_RADIUS:
            while data[run_end:start].endswith(unit):
                start -= len(unit)
            while data[stop:].startswith(unit):
                stop += len(unit)
            boundaries = {
                boundary for boundary in boundaries if not start < boundary < stop
            } | {start, stop}
            key_lengths[start], run_end = (
                len(unit) * math.ceil(DEFAULT_MIN_BYTES / len(unit)),
                stop,
            )
    return [
        (data[start:stop][: key_lengths.get(start)], data[start:stop])
        for start, stop in pairwise(sorted(boundaries))
    ]


def brute_force_deduplicate(rows):
    first_doc_by_key, deduplicated = {}, []
    for doc_id, text in rows:
        runs = groupby(
            merge_periodic_chunks(text),
            key=lambda chunk: first_doc_by_key.setdefault(chunk[0], doc_id) != doc_id,
        )
        merged_runs = [
            (is_duplicate, b"".join(chunk for _, chunk in chunks))
            for is_duplicate, chunks in runs
        ]
        remaining = b"".join(
            run
            for is_duplicate, run in merged_runs
            if not is_duplicate or len(run) < DEFAULT_MIN_BYTES
        )
        deduplicated.append((doc_id, remaining.decode()))
    return deduplicated


def test_texts_in_a_batch_are_chunked_independently():
    texts = [
        "",
        generate_text(1, 300),
        "x",
        "",
        "a" * 500,
        "".join(random.Random(0).choices("世界和平😀", k=400)),
        "",
    ]
    data, offsets = to_utf8_buffer(pa.array(["skipped", *texts])[1:])
    chunks = [
        data[start:end].tobytes()
        for start, end in pairwise(
            [*find_chunk_starts(data, offsets, DEFAULT_RADIUS), len(data)]
        )
    ]
    assert chunks == [
        chunk for text in texts for chunk in chunk_with_rolling_hash(text)
    ]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 1000)
    assert (
        len(
            set(chunk_with_rolling_hash(text))
            - set(chunk_with_rolling_hash(f"{text[:3000]}inserted{text[3000:]}"))
        )
        <= 3
    )


def test_query_matches_brute_force(spark):
    data_dir = get_sample_folder("sf0.001")
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_dir, "documents", "doc_id")
    ]
    assert (
        collect_tuples(queries.repeated_passages(spark, data_dir), "doc_id", "text")
        == brute_force_deduplicate(rows)
        != rows
    )


def test_detects_fifty_word_duplicates_at_any_offset_without_false_positives(spark):
    rows = [
        (i, f"{generate_text(-i - 1, i % 37)} {generate_text(i % 300 + 1000, 51)} #{i}")
        for i in range(600)
    ]
    actual = collect_tuples(remove_repeated_passages(documents(spark, rows)))
    for (doc_id, text), (_, remaining, num_removed, spans) in zip(
        rows, actual, strict=True
    ):
        assert (
            len(spans) == (doc_id >= 300) and len(remaining) == len(text) - num_removed
        )
        assert all(
            text[span.start : span.end] in rows[doc_id - 300][1] for span in spans
        )


@pytest.mark.parametrize("unit", ["spam ", "to ", "buy it now\n", "世界", "====="])
def test_detects_periodic_runs_across_contexts_and_lengths(spark, unit):
    # The spam texts are synthetic test data.
    repeat_counts = [8, 60, 60, 450, 51]
    rows = [
        (i, f"{generate_text(i, 30)} {unit * count}{generate_text(i + 50, 30)}")
        for i, count in enumerate(repeat_counts)
    ]
    actual = collect_tuples(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
    )
    assert actual[:2] == rows[:2]
    for doc_id, remaining in actual[2:]:
        prefix = generate_text(doc_id, 30)
        suffix = generate_text(doc_id + 50, 30)
        assert remaining.startswith(prefix) and remaining.endswith(suffix)
        assert len(remaining.encode()) - len(prefix) - len(suffix) < DEFAULT_MIN_BYTES


def test_edge_case_rows(spark):
    long_text = generate_text(3, 100_000)
    short_text = generate_text(4, 60)
    below_min_rows = [(5, "hi"), (6, "hi")]
    rows = [
        (None, short_text),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, long_text),
        (4, long_text),
        (4, short_text),
        *below_min_rows,
    ]
    actual = collect_tuples(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
    )
    assert actual == [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, ""),
        (4, ""),
        (4, short_text),
        *below_min_rows,
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
