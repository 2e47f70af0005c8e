"""Helpers for processing Arrow batches with NumPy on executors."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Vectorized text processing uses tens of bytes of memory per input byte, so batches are sliced to about this size.
SLICE_BYTES = 1 << 20


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to ``max_bytes`` of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        for start, stop in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)
            # Python workers are reused, and Arrow would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow and glibc allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total weight of at most ``max_weight``, or a single oversized item."""
    cumulative = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] + max_weight, side="right"
                )
            )
            - 1,
        )
        yield start, stop
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def strings(texts: pa.Array) -> Iterator[str]:
    """Iterate over ``texts`` lazily, to avoid materializing the whole batch as Python objects."""
    return (text.as_py() for text in texts)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts`` and their offsets, as in :func:`lengths_to_offsets`."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array with one value per pair of adjacent ``offsets``. Inverse of :func:`to_utf8_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
