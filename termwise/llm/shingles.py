"""Word shingle sets, represented as sorted 64-bit hashes. This code runs on executors."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from termwise.llm.batches import lengths_to_offsets, ranges

# 2^64 divided by the golden ratio: an odd multiplier with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets of several texts, concatenated in ``tokens``. Text ``i`` has ``sizes[i]`` tokens, sorted ascending."""

    tokens: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.tokens[start:stop])
            for start, stop in pairwise(lengths_to_offsets(self.sizes))
        ]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text, lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that short texts fill one shingle and no shingle spans two texts.
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[ranges(padded_offsets[:-1], word_counts)] = word_hashes
    shingle_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        shingle_hashes *= HASH_MULTIPLIER
        shingle_hashes += padded[shift : shift + len(shingle_hashes)]

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    tokens = shingle_hashes[ranges(padded_offsets[:-1], shingle_counts)].view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets):
        tokens[start:stop].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    return ShingleSets(
        tokens[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, in order, and the word count of each text."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(split_texts.values).to_numpy() > 0
    encoded = split_texts.values.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()[is_word]], np.diff(
        lengths_to_offsets(is_word)[split_texts.offsets.to_numpy()]
    )
