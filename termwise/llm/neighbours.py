"""Approximate maximum inner product search, using stable random projections and a chi-square stopping test.

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller
distance. The vectors are then projected onto a few Gaussian directions. Since these are 2-stable, a pair's
squared projected distance is its true squared distance times a chi-square variable. A query reads its projected
neighbours from a kd-tree, nearest first, and verifies them against the original vectors. It stops once
a vector as near as its k-th best would already have been seen with probability ``confidence`` (Sun et al.,
"SRS: solving c-approximate nearest neighbor queries in high dimensional Euclidean space with a tiny
index", VLDB 2014).

The top levels of the kd-tree partition the rows into regions, and oversized regions are salted into several
shards of bounded size; each shard builds its own subtree. A query searches its home shard first,
and then only the shards within the search radius given by the stopping test.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.llm.batches import to_list_array, lengths_to_offsets, ranges
from termwise.llm.kdtree import KdTree, PointIndex
from termwise.llm.visits import probe_shards
from termwise.operators.frames import empty_frame, repartition_small_scan
from termwise.sources.storage import materialize

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_CANDIDATES_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"

# Widens the search radius by more than the floating-point rounding error, so that exact ties are never missed.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the ``k`` largest inner products. Each true neighbour is found with probability at least ``confidence``.

    Every row is indexed. Only the top levels of the kd-tree are fitted on a sample, of at most about
    ``sample_rows`` rows, which affects shard balance but not the recall guarantee.
    """

    k: int = 20
    projections: int = 16
    confidence: float = 0.95
    shard_rows: int = 8192
    sample_rows: int = 65_536
    seed: int = 0

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score`` for each query's neighbours.

        Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its
        own id, and ties go to the smaller id. Rows with a null id are dropped, as are vectors that are
        null, zero, or contain a null or non-finite component. Rows are deduplicated by id, keeping the vector
        that sorts first. Shorter vectors are zero-padded. If either input is empty, the result is empty.
        """
        vectors = materialize(_select_valid_vectors(vectors), "vectors")
        queries = materialize(_select_valid_vectors(queries), "queries")
        num_rows, width, max_norm = vectors.selectExpr(
            "count(*)", "max(size(embedding))", "sqrt(max(square))"
        ).first()
        if not num_rows:
            return empty_frame(vectors.sparkSession, _RESULT_SCHEMA)
        directions = np.random.default_rng(self.seed).standard_normal(
            (width + 1, self.projections)
        )
        space = _SearchSpace(
            directions,
            max_norm,
            chi_square_quantile(self.confidence, self.projections),
            self.k,
        )

        sample_df = vectors.filter(
            F.pmod(F.xxhash64("id"), F.lit(num_rows)) < self.sample_rows
        )
        points = sample_df.mapInArrow(
            partial(_project, space=space), "id bigint, point array<double>"
        ).toArrow()
        top_tree = KdTree.fit(
            _to_matrix(points.sort_by("id")["point"], self.projections),
            self._regions(num_rows),
        )

        regions_df = vectors.mapInArrow(
            partial(_assign_regions, space=space, top=top_tree), "region bigint"
        )
        region_sizes = dict(regions_df.groupBy("region").count().collect())
        shards = _ShardLayout(
            top_tree,
            np.array(
                [
                    region_sizes.get(leaf, 0) // self.shard_rows + 1
                    for leaf in range(top_tree.leaves)
                ]
            ),
        )
        return self._best(_search_shards(vectors, queries, space, shards))

    def _regions(self, num_rows: int) -> int:
        return min(num_rows // self.shard_rows + 1, self.sample_rows // 16)

    def _best(self, candidates_df: DataFrame) -> DataFrame:
        exploded_df = candidates_df.select(
            "query_id", F.inline(F.arrays_zip("ids", "scores"))
        ).toDF("query_id", "vec_id", "score")
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return exploded_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= self.k)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom, by bisection on the CDF's power series."""

    def cdf(value: float) -> float:
        powers = (dof / 2 + step for step in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _SearchSpace:
    """The mapping onto the unit sphere, the random projection, and the stopping test."""

    directions: np.ndarray
    longest: float
    quantile: float
    k: int

    def read(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return _to_matrix(rows["embedding"], len(self.directions) - 1)

    def project(self, vectors: np.ndarray, as_queries: bool = False) -> np.ndarray:
        scaled = vectors / (
            _safe_norms(vectors)[:, None] if as_queries else self.longest
        )
        extra_coord = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return np.column_stack([scaled, extra_coord]) @ self.directions

    def reach(self, kth_score: float, query_norm: float) -> float:
        """Return the squared projected distance at which a query with this k-th best score can stop searching."""
        return (
            self.quantile * max(2 - 2 * kth_score / (query_norm * self.longest), 0)
            + _TOLERANCE
        )


@dataclass(frozen=True)
class _ShardLayout:
    """The top levels of the kd-tree and the number of shards each region is salted into."""

    top: KdTree
    counts: np.ndarray

    def of(self, points: np.ndarray, salts: np.ndarray) -> np.ndarray:
        regions = self.top.leaf_of(points)
        return lengths_to_offsets(self.counts)[regions] + salts % self.counts[regions]

    def within(self, point: np.ndarray, sq_radius: float) -> np.ndarray:
        regions = self.top.leaves_within(point, sq_radius)
        return ranges(lengths_to_offsets(self.counts)[regions], self.counts[regions])


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    sq_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"), "embedding", sq_norm.alias("square")
    )
    df = df.filter(
        F.isnotnull("id") & (F.col("square") > 0) & (F.col("square") < math.inf)
    )
    return (
        df.groupBy("id")
        .agg(F.min(F.struct("embedding", "square")).alias("least"))
        .select("id", "least.*")
    )


def _search_shards(
    vectors: DataFrame, queries: DataFrame, space: _SearchSpace, shards: _ShardLayout
) -> DataFrame:
    """Search each query's home shard, then other shards in its radius for candidates that reach its k-th best score."""

    def with_shard(df: DataFrame, as_queries: bool) -> DataFrame:
        df = repartition_small_scan(
            df.select("id", "embedding", F.xxhash64("id", F.lit("salt")).alias("shard"))
        )
        return df.mapInArrow(
            partial(_assign_shards, space=space, shards=shards, as_queries=as_queries),
            df.schema,
        )

    index_df = materialize(with_shard(vectors, as_queries=False), "index")
    home_queries_df = materialize(with_shard(queries, as_queries=True), "queries")
    search = partial(_search_shard, space=space)
    unbounded_df = home_queries_df.withColumn("floor", F.lit(-math.inf))
    home_candidates_df = materialize(
        probe_shards(index_df, unbounded_df, "id", search, _CANDIDATES_SCHEMA), "near"
    )

    min_scores_df = home_candidates_df.select(
        F.col("query_id").alias("id"), F.get("scores", space.k - 1).alias("floor")
    )
    bounded_df = home_queries_df.join(min_scores_df, "id", "left").fillna(
        -math.inf, "floor"
    )
    route = partial(_route_queries, space=space, shards=shards)
    routed_df = bounded_df.mapInArrow(
        route, f"{bounded_df.schema.toDDL()}, others array<bigint>"
    )
    probes_df = routed_df.withColumn("shard", F.explode("others")).drop("others")
    return home_candidates_df.unionByName(
        probe_shards(index_df, probes_df, "id", search, _CANDIDATES_SCHEMA)
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix of doubles, zero-padding or truncating each row to ``width``."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix[:, :width]


def _safe_norms(vectors: np.ndarray) -> np.ndarray:
    # Only a query truncated to the index's width can be zero. All its scores are 0, so any nonzero norm works.
    norms = np.linalg.norm(vectors, axis=1)
    return np.where(norms > 0, norms, 1)


def _project(
    batches: Iterable[pa.RecordBatch], space: _SearchSpace
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = space.project(space.read(batch))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "point": to_list_array(points.ravel(), [points.shape[1]] * len(batch)),
            }
        )


def _assign_regions(
    batches: Iterable[pa.RecordBatch], space: _SearchSpace, top: KdTree
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"region": top.leaf_of(space.project(space.read(batch)))})


def _assign_shards(
    batches: Iterable[pa.RecordBatch],
    space: _SearchSpace,
    shards: _ShardLayout,
    as_queries: bool,
) -> Iterator[pa.RecordBatch]:
    """Replace the salt in the ``shard`` column with the shard id."""
    for batch in batches:
        shard_ids = shards.of(
            space.project(space.read(batch), as_queries), batch["shard"].to_numpy()
        )
        yield batch.drop_columns("shard").append_column("shard", pa.array(shard_ids))


def _route_queries(
    batches: Iterable[pa.RecordBatch], space: _SearchSpace, shards: _ShardLayout
) -> Iterator[pa.RecordBatch]:
    chunk_size = 1 + 1_000_000 // int(shards.counts.sum())
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        queries = space.read(chunk)
        sq_radii = map(space.reach, chunk["floor"].to_numpy(), _safe_norms(queries))
        nearby_shards = map(
            shards.within, space.project(queries, as_queries=True), sq_radii
        )
        other_shards = [
            shard_ids[shard_ids != home]
            for shard_ids, home in zip(nearby_shards, chunk["shard"].to_numpy())
        ]
        yield chunk.append_column(
            "others",
            to_list_array(np.concatenate(other_shards), list(map(len, other_shards))),
        )


def _search_shard(
    residents: pa.Table, visitors: Iterable[pa.Table], space: _SearchSpace
) -> Iterator[pa.RecordBatch]:
    ids, vectors = _limit_duplicate_vectors(
        residents["id"].to_numpy(), space.read(residents), space.k + 1
    )
    index = PointIndex(space.project(vectors))

    def find_top_k(
        query_id: int,
        query: np.ndarray,
        point: np.ndarray,
        norm: float,
        min_score: float,
    ):
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        for rows in index.nearest_first(point, lambda: space.reach(min_score, norm)):
            rows = rows[
                vectors.take(rows, 0) @ query
                >= min_score - _TOLERANCE * norm * space.longest
            ]
            rows = rows[ids[rows] != query_id]
            if len(rows):
                # Sum in a fixed order so that identical vectors get identical scores regardless of their position.
                top_ids = np.append(top_ids, ids[rows])
                scores = np.append(scores, np.cumsum(vectors[rows] * query, 1)[:, -1])
                order = np.lexsort((top_ids, -scores))[: space.k]
                top_ids, scores = top_ids[order], scores[order]
                min_score = (
                    max(min_score, scores[-1]) if len(scores) == space.k else min_score
                )
        return top_ids, scores

    for batch in visitors:
        queries = space.read(batch)
        inputs = (
            queries,
            space.project(queries, as_queries=True),
            _safe_norms(queries),
            batch["floor"].to_numpy(),
        )
        neighbour_ids, scores = zip(*map(find_top_k, batch["id"].to_numpy(), *inputs))
        list_columns = (
            to_list_array(np.concatenate(arrays), list(map(len, neighbour_ids)))
            for arrays in (neighbour_ids, scores)
        )
        yield pa.record_batch(
            [batch["id"].combine_chunks(), *list_columns], ["query_id", "ids", "scores"]
        )


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first ``max_copies`` of each vector. Ties go to smaller ids, so later copies are never neighbours."""
    _, group_ids, counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    keep_indices = np.argsort(group_ids, kind="stable")[
        ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, max_copies))
    ]
    return ids[keep_indices], vectors[keep_indices]
