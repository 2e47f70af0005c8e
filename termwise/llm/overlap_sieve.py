"""A lossless prefilter for set similarity joins: a set can only match if most of its tokens occur in other sets.

Checking this takes one pass over every token in the corpus, so tokens are shuffled in packed form: four
bytes each, with their owning set keys in runs. Truncated hashes can make a unique token look shared, but never
the reverse, so there are no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.llm.batches import to_list_array, slice_text_batches
from termwise.llm.shingles import HASH_MULTIPLIER, build_shingle_sets
from termwise.session import get_shuffle_partitions

# Target number of tokens that one task sorts at a time.
_TOKENS_PER_BUCKET = 2_000_000

_SLICE_BYTES = 4 << 20

# Sentinels for a token found in several sets of one slice: its owner, and the token that counts it for each set.
_MULTIPLE_OWNERS = 0
_KNOWN_SHARED = 0


def compute_set_keys(digests: list[bytes]) -> np.ndarray:
    """Derive a 64-bit key from each set's digest. Keys are odd, so they never collide with ``_MULTIPLE_OWNERS``."""
    return np.frombuffer(b"".join(digests), np.int64)[::2] | 1


def compute_shared_token_bounds(
    texts: DataFrame, width: int, total_tokens: int
) -> DataFrame:
    """Return ``shared``, an upper bound on the shingles each ``set_key`` shares with other sets, omitting zeros."""
    buckets = total_tokens // _TOKENS_PER_BUCKET + 1
    bucketed_df = texts.select("text").mapInArrow(
        partial(_bucket_tokens, width=width, buckets=buckets),
        "bucket int, tokens array<int>, owners array<bigint>",
    )
    partitioned_df = bucketed_df.repartitionById(
        get_shuffle_partitions(texts.sparkSession), "bucket"
    )
    owners_df = partitioned_df.groupBy("bucket").applyInArrow(
        _find_shared_token_owners, "set_key bigint"
    )
    return owners_df.groupBy("set_key").agg(F.count("*").alias("shared"))


def _bucket_tokens(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Send each distinct token of a slice to its hash bucket once, so that very common tokens do not cause skew."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], width)
        keys = compute_set_keys(shingle_sets.digests())
        is_first_copy = np.zeros(len(keys), bool)
        is_first_copy[np.unique(keys, return_index=True)[1]] = True
        tokens = shingle_sets.tokens[np.repeat(is_first_copy, shingle_sets.sizes)]
        owners = np.repeat(keys, shingle_sets.sizes * is_first_copy)

        distinct_tokens, inverse, owner_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = owner_counts[inverse] > 1
        shared_tokens = distinct_tokens[owner_counts > 1]
        hashes = (
            np.append(np.where(is_shared, tokens ^ owners, tokens), shared_tokens).view(
                np.uint64
            )
            * HASH_MULTIPLIER
        )
        bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        short_hashes = hashes.astype(np.int32)
        short_hashes[np.flatnonzero(is_shared)] = _KNOWN_SHARED
        owners = np.append(owners, np.full(len(shared_tokens), _MULTIPLE_OWNERS))

        order = np.argsort(bucket, kind="stable")
        bucket_ids, counts = np.unique(bucket[order], return_counts=True)
        columns = [
            bucket_ids.astype(np.int32),
            to_list_array(short_hashes[order], counts),
            to_list_array(owners[order], counts),
        ]
        yield pa.record_batch(columns, ["bucket", "tokens", "owners"])


def _find_shared_token_owners(bucket: pa.Table) -> pa.Table:
    tokens, owners = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("tokens", "owners")
    )
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    is_shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    is_shared |= tokens[starts] == _KNOWN_SHARED
    shared_owners = owners[np.repeat(is_shared, np.diff(starts, append=len(tokens)))]
    return pa.table({"set_key": shared_owners[shared_owners != _MULTIPLE_OWNERS]})
