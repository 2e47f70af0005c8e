"""Document fingerprinting with polynomial prefix hashes.

For every length n, a text's prefix hash array stores the sum of (code point + 1) * BASE^position over its
first n code points, modulo the prime 2^61 - 1. Any two spans can then be compared with two subtractions,
and a binary search over that comparison finds the longest common extension from any two offsets.
Distinct spans of length n collide for at most n of the 2^61 possible bases.

All public functions return column expressions, so they work on any DataFrame, including an empty one,
and cause no shuffle. A null text is treated as empty, and offsets are zero-based code point positions.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from termwise.llm.batches import strings
from termwise.llm.corpus import whole_text

MODULUS = (1 << 61) - 1

# Any large residue works. Fingerprints are only comparable if they use the same base.
BASE = 0x1F3D_5B79_A2C4_E681

# Minimum length of a match between two differences. Unrelated texts share shorter spans by chance.
MIN_MATCH_LENGTH = 16

# Each multiplier doubles the length of the hashed spans, up to ``MIN_MATCH_LENGTH``.
_SPAN_MULTIPLIERS = {
    span: np.uint64(pow(0x9E37_79B9_7F4A_7C15, span, 1 << 64)) for span in (1, 2, 4, 8)
}

_SIMILARITY_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "common_prefix": pa.int64(),
        "common_suffix": pa.int64(),
        "likeness": pa.float64(),
    }
)


class PowerTable:
    """Cache of the powers of ``BASE``, stored as low and high 32-bit halves and extended on demand."""

    def __init__(self):
        self.low = np.ones(1, np.uint32)
        self.high = np.zeros(1, np.uint32)

    def __getitem__(self, exponent: int) -> int:
        return self.low.item(exponent) | self.high.item(exponent) << 32

    def reach(self, exponent: int) -> None:
        if exponent >= len(self.low):
            power, count = self[len(self.low) - 1], exponent - len(self.low) + 4096
            new_powers = np.fromiter(
                ((power := power * BASE % MODULUS) for _ in range(count)),
                np.uint64,
                count,
            )
            self.low = np.append(self.low, new_powers.astype(np.uint32))
            self.high = np.append(self.high, (new_powers >> 32).astype(np.uint32))


class PrefixHashes:
    """Prefix hash array of one text. Each entry is stored as two sums of 32-bit halves and reduced on read."""

    def __init__(self, text: str, powers: PowerTable):
        self.length, self.powers = len(text), powers
        powers.reach(self.length)
        self.digits = digits = np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        ) + np.uint64(1)
        # Since 2^61 mod MODULUS is 1, shifting a residue left by 32 bits is a rotation of its 61 bits.
        high = digits * powers.high[: self.length]
        terms = (
            digits * powers.low[: self.length] + ((high << 32) & MODULUS) + (high >> 29)
        )
        self.low, self.high = np.zeros((2, self.length + 1), np.uint64)
        np.cumsum(terms & 0xFFFF_FFFF, out=self.low[1:])
        np.cumsum(terms >> 32, out=self.high[1:])

    def __getitem__(self, length: int) -> int:
        return (self.low.item(length) + (self.high.item(length) << 32)) % MODULUS

    @property
    def fingerprint(self) -> str:
        return f"{self.length:08x}{self[self.length]:016x}"

    def equal(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Check whether the spans of ``length`` at the two start offsets are in bounds and equal."""
        if (
            min(
                start,
                other_start,
                length,
                self.length - start - length,
                other.length - other_start - length,
            )
            < 0
        ):
            return False
        span_hash = self[start + length] - self[start]
        other_span_hash = other[other_start + length] - other[other_start]
        return (
            span_hash * other.powers[other_start] - other_span_hash * self.powers[start]
        ) % MODULUS == 0

    def extension(self, start: int, other: "PrefixHashes", other_start: int) -> int:
        """Return the number of consecutive code points that match from the two start offsets."""
        max_length = min(self.length - start, other.length - other_start)
        return _search_longest_match(
            max_length, lambda length: self.equal(start, other, other_start, length)
        )

    def likeness(self, other: "PrefixHashes") -> dict:
        prefix_length = self.extension(0, other, 0)
        suffix_length = _search_longest_match(
            min(self.length, other.length) - prefix_length,
            lambda length: self.equal(
                self.length - length, other, other.length - length, length
            ),
        )
        middle_overlap = _count_shared_code_points(
            self.digits[prefix_length : self.length - suffix_length],
            other.digits[prefix_length : other.length - suffix_length],
        )
        max_length = max(self.length, other.length)
        # Cap the score below 1 for texts that contain the same spans in a different order.
        similarity = (
            1.0
            if prefix_length == max_length
            else min(prefix_length + middle_overlap + suffix_length, max_length - 1)
            / max_length
        )
        return {
            "fingerprint": other.fingerprint,
            "common_prefix": prefix_length,
            "common_suffix": suffix_length,
            "likeness": similarity,
        }


def fingerprint(text: Column | str) -> Column:
    """Return the length and hash of the full ``text`` as 24 hexadecimal digits. Equal texts have equal fingerprints."""
    return _apply_prefix_udf(
        "string", pa.string(), lambda hashes: hashes.fingerprint, [text]
    )


def spans_equal(
    text: Column | str,
    start: Column,
    other: Column | str,
    other_start: Column,
    length: Column,
) -> Column:
    """Check whether two spans of ``length`` are equal. False if either is out of bounds; null if a numeric argument is null."""

    def compare_spans(
        left: PrefixHashes,
        right: PrefixHashes,
        left_start: int,
        right_start: int,
        span_length: int,
    ) -> bool:
        return left.equal(left_start, right, right_start, span_length)

    return _apply_prefix_udf(
        "boolean", pa.bool_(), compare_spans, [text, other], start, other_start, length
    )


def longest_common_extension(
    text: Column | str, start: Column, other: Column | str, other_start: Column
) -> Column:
    """Return the match length in code points from the two offsets. 0 if an offset is out of bounds; null if one is null."""

    def compute_extension(
        left: PrefixHashes, right: PrefixHashes, left_start: int, right_start: int
    ) -> int:
        return left.extension(left_start, right, right_start)

    return _apply_prefix_udf(
        "bigint", pa.int64(), compute_extension, [text, other], start, other_start
    )


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return a struct with the ``fingerprint`` of ``text`` and an ``others`` array with one entry per other text.

    Each entry holds that text's ``fingerprint``, the non-overlapping ``common_prefix`` and ``common_suffix`` lengths,
    and ``likeness``: the fraction of the longer text covered by the prefix, the suffix and any shared spans of at
    least ``MIN_MATCH_LENGTH`` code points between them, in any order. It is 1 only for equal texts.
    """

    def compare_hashes(hashes: PrefixHashes, *other_hashes: PrefixHashes) -> dict:
        return {
            "fingerprint": hashes.fingerprint,
            "others": [hashes.likeness(other) for other in other_hashes],
        }

    entry_schema = "struct<fingerprint: string, common_prefix: bigint, common_suffix: bigint, likeness: double>"
    arrow_type = pa.struct(
        {"fingerprint": pa.string(), "others": pa.list_(_SIMILARITY_TYPE)}
    )
    return _apply_prefix_udf(
        f"struct<fingerprint: string, others: array<{entry_schema}>>",
        arrow_type,
        compare_hashes,
        [text, *others],
    )


def _search_longest_match(max_length: int, is_match: Callable[[int], bool]) -> int:
    """Binary search for the longest match up to ``max_length``. Length 1 is checked first, since most pairs differ there."""
    if max_length < 1 or not is_match(1):
        return 0
    return bisect_left(
        range(1, max_length + 1), True, key=lambda length: not is_match(length)
    )


def _count_shared_code_points(left: np.ndarray, right: np.ndarray) -> int:
    """Count the code points in shared spans of ``MIN_MATCH_LENGTH`` on each side, and return the smaller count."""
    if min(len(left), len(right)) < MIN_MATCH_LENGTH:
        return 0
    for span, multiplier in _SPAN_MULTIPLIERS.items():
        left = left[:-span] * multiplier + left[span:]
        right = right[:-span] * multiplier + right[span:]
    left_sorted = np.sort(left)
    right_sorted = np.sort(right)
    if not np.any(
        right_sorted.take(right_sorted.searchsorted(left_sorted), mode="clip")
        == left_sorted
    ):
        return 0
    return min(
        _count_covered_code_points(left, right_sorted),
        _count_covered_code_points(right, left_sorted),
    )


def _count_covered_code_points(
    span_hashes: np.ndarray, other_hashes: np.ndarray
) -> int:
    """Count the code points covered by ``span_hashes`` that match the sorted ``other_hashes``, pairing them one-to-one."""
    positions = np.argsort(span_hashes, kind="stable")
    span_hashes = span_hashes[positions]
    match_indices = (
        other_hashes.searchsorted(span_hashes)
        + np.arange(len(span_hashes))
        - span_hashes.searchsorted(span_hashes)
    )
    matched_positions = np.sort(
        positions[
            (match_indices < len(other_hashes))
            & (other_hashes.take(match_indices, mode="clip") == span_hashes)
        ]
    )
    return int(
        np.minimum(
            np.diff(matched_positions, prepend=-MIN_MATCH_LENGTH), MIN_MATCH_LENGTH
        ).sum()
    )


def _apply_prefix_udf(
    return_type: str,
    arrow_type: pa.DataType,
    func: Callable,
    text_cols: list,
    *numeric_cols: Column,
) -> Column:
    """Call ``func`` on each row with the prefix hashes of ``text_cols`` followed by the values of ``numeric_cols``."""
    num_texts = len(text_cols)

    @F.arrow_udf(return_type)
    def prefix_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        powers = PowerTable()

        def process_row(*values):
            if None in values:
                return None
            return func(
                *(PrefixHashes(text, powers) for text in values[:num_texts]),
                *values[num_texts:],
            )

        for batch in batches:
            yield pa.array(
                list(map(process_row, *map(strings, batch.flatten()))), arrow_type
            )

    input_cols = [*map(whole_text, text_cols), *numeric_cols]
    return prefix_hashes(
        F.struct(
            *(column.alias(f"cell{index}") for index, column in enumerate(input_cols))
        )
    )
