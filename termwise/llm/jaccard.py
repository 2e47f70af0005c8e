"""Exact n-gram Jaccard self-join using signature trees, and near-duplicate grouping built on it.

1. Identical shingle sets are deduplicated, and sets that share too few shingles with the rest
   of the corpus to have any match are filtered out (``overlap_sieve``).
2. The remaining sets are sorted so that similar sets are adjacent, then split into shards of bounded size.
   Each shard is indexed by one signature tree (``signature_tree``).
3. Above the shard level a bitmap would be saturated, so the top level is a sparse index of each set's
   rarest tokens, with a size range per token. Any two similar sets share one of these tokens. A set probes the
   shards it matches in that index, and a dual-tree traversal joins a shard's tree with trees of its probe sets.

Probing runs in two passes. In the first, a set only probes the nearest preceding shard for each rare
token, which connects a large cluster of near-duplicates at linear cost. The second runs all remaining probes
that could still merge two groups, with the smaller group as the probe side. The full list of pairs is
never materialized, and no task holds more than one shard and one batch of probe sets.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.llm.batches import to_list_array, split_by_weight, slice_text_batches
from termwise.llm.corpus import select_id_and_text, pack_rows, whole_text
from termwise.llm.overlap_sieve import compute_set_keys, compute_shared_token_bounds
from termwise.llm.shingles import ShingleSets, build_shingle_sets
from termwise.llm.signature_tree import find_similar_pairs, find_spanning_edges
from termwise.llm.visits import probe_shards
from termwise.operators.components import connected_components
from termwise.operators.joins import broadcast_if_few_keys, join_null_safe
from termwise.operators.numbering import with_running_totals
from termwise.sources.storage import materialize

# Fixed overhead added to each set's token count, so that the number of sets per shard is bounded too.
_SET_WEIGHT = 64

_ROW_KEY = ["doc_id", "text_hash"]

# Joins the signature trees of two tables of sets. A self-join within a shard passes the same table twice.
_TreeJoin = Callable[[pa.Table, pa.Table, Fraction], pa.RecordBatch]


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than ``width`` words is one shingle.
    A null or blank text has an empty set and matches nothing, not even its own duplicates. The ``threshold``
    is inclusive. ``shard_tokens`` bounds memory per task and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    shard_tokens: int = 1 << 17

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

        Duplicate rows each get an output row, and rows that only share an id are separate documents.
        Null ids are included, but ``component_id`` is null only if the group has no other id. Other columns
        are ignored, and an empty input returns an empty result.
        """
        return self._with_leaders(docs).select(
            "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the first row (the leader) of each group with all its columns, keeping one copy of a duplicate row."""
        rows = self._with_leaders(docs).filter("n_shingles > 0")
        key_counts = rows.groupBy(
            *_ROW_KEY, (F.col("leader") == _row_sort_key()).alias("leads")
        ).count()
        duplicate_keys = materialize(
            key_counts.filter("NOT leads OR count > 1").drop("count"), "duplicates"
        )
        keyed_docs = pack_rows(docs).withColumns(
            {"doc_id": F.col("doc.doc_id"), "text_hash": _text_hash("doc.text")}
        )
        deduplicated = join_null_safe(
            keyed_docs, broadcast_if_few_keys(duplicate_keys), _ROW_KEY, "left_anti"
        )
        duplicate_leader_keys = duplicate_keys.filter("leads")
        if not duplicate_leader_keys.isEmpty():
            leader_copies = join_null_safe(
                keyed_docs,
                broadcast_if_few_keys(duplicate_leader_keys),
                _ROW_KEY,
                "left_semi",
            )
            deduplicated = deduplicated.unionByName(
                leader_copies.dropDuplicates(_ROW_KEY)
            )
        return deduplicated.select("doc.*")

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it is linked to.

        Links are counted within tasks and never materialized, and exact duplicates add no cost. Unlike
        :meth:`groups`, this must find every link, so runtime is quadratic in the size of a near-duplicate cluster.
        """
        rows, sets = self._rows_and_sets(docs)
        sharded_sets, postings = self._sharded(self._candidates(docs, sets))
        weighted_sets = sharded_sets.join(sets.select("node", "copies"), "node")
        partial_counts = self._visit(
            weighted_sets,
            _route_to_earlier_shards(postings),
            _count_links,
            "node bigint, n_links bigint",
        )
        counts = (
            partial_counts.union(sets.selectExpr("node", "copies - 1"))
            .groupBy("node")
            .agg(F.sum("n_links").alias("n"))
        )
        counts_by_set = materialize(
            sets.join(counts, "node").select("digest", "n"), "link-counts"
        )
        return rows.join(counts_by_set, "digest", "left").selectExpr(
            "doc_id", "coalesce(n, 0) AS n_links"
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _rows_and_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all rows with their set ``digest``, and the distinct sets with a ``node`` id and first row (``leader``)."""
        schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, set_key bigint"
        rows = materialize(
            _with_text_hash(docs).mapInArrow(
                partial(_summarize_shingle_sets, width=self.width), schema
            ),
            "rows",
        )
        rows_by_set = rows.filter("n_shingles > 0").groupBy(
            "digest", "set_key", "n_shingles"
        )
        sets = rows_by_set.agg(
            F.min(_row_sort_key()).alias("leader"), F.count("*").alias("copies")
        )
        return rows, materialize(
            sets.withColumn("node", F.monotonically_increasing_id()), "sets"
        )

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's key and set size, with the :func:`_row_sort_key` of its group's first row as ``leader``."""
        rows, sets = self._rows_and_sets(docs)
        set_components = sets.join(
            self._components(*self._sharded(self._candidates(docs, sets))),
            "node",
            "left",
        )
        set_components = materialize(
            set_components.selectExpr(
                "digest", "leader", "coalesce(component, node) AS component"
            ),
            "linked",
        )
        leaders = materialize(
            set_components.groupBy("component").agg(F.min("leader").alias("leader")),
            "leaders",
        )
        leaders_by_set = materialize(
            set_components.drop("leader").join(leaders, "component").drop("component"),
            "set-leaders",
        )
        return rows.join(leaders_by_set, "digest", "left").withColumn(
            "leader", F.coalesce("leader", _row_sort_key())
        )

    def _candidates(self, docs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return ``node`` and ``tokens`` for the sets that pass the overlap filter."""
        numerator, denominator = self._ratio.as_integer_ratio()
        overlap_bounds = compute_shared_token_bounds(
            select_id_and_text(docs),
            self.width,
            sets.agg(F.sum("n_shingles")).first()[0] or 0,
        )
        candidate_sets = sets.join(overlap_bounds, "set_key").filter(
            denominator * F.col("shared") >= numerator * F.col("n_shingles")
        )
        candidate_sets = materialize(
            candidate_sets.select("leader.doc_id", "leader.text_hash", "node"),
            "passing",
        )
        candidate_texts = join_null_safe(
            _with_text_hash(docs), broadcast_if_few_keys(candidate_sets), _ROW_KEY
        ).select("node", "text")
        with_tokens = candidate_texts.mapInArrow(
            partial(_extract_tokens, width=self.width),
            "node bigint, tokens array<bigint>",
        )
        return materialize(with_tokens.dropDuplicates(["node"]), "candidates")

    def _sharded(self, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the candidates that may have a link, with their ``place`` and ``shard``, and their rare-token postings."""
        rare_tokens = materialize(self._rare_tokens(candidates), "rare-tokens")
        shard_assignments = materialize(self._place_in_shards(rare_tokens), "places")
        postings = rare_tokens.drop("locality", "unshared").join(
            shard_assignments.select("node", "shard"), "node"
        )
        return materialize(
            candidates.join(shard_assignments, "node"), "placed"
        ), materialize(postings, "postings")

    def _components(self, sharded_sets: DataFrame, postings: DataFrame) -> DataFrame:
        """Return ``node`` and its connected ``component`` for each set in ``sharded_sets``."""
        singleton_groups = sharded_sets.withColumn("group", F.col("node"))
        initial_components = connected_components(
            self._visit(
                singleton_groups,
                _route_to_previous_shard(postings),
                _link_groups,
                "a bigint, b bigint",
            )
        )
        groups = sharded_sets.join(initial_components, "node", "left").selectExpr(
            "node", "coalesce(component, node) AS group"
        )
        groups = materialize(groups, "first-groups")

        routes = materialize(_route_to_remaining_shards(postings, groups), "visits")
        edges = self._visit(
            sharded_sets.join(groups, "node"),
            routes,
            _link_groups,
            "a bigint, b bigint",
            at_home=False,
        )
        merged = groups.join(
            connected_components(edges).withColumnRenamed("node", "group"),
            "group",
            "left",
        )
        return merged.selectExpr("node", "coalesce(component, group) AS component")

    def _rare_tokens(self, candidates: DataFrame) -> DataFrame:
        """Apply prefix filtering: return each token that could be the rarest one its set shares with a similar set.

        In that case only this token and more frequent ones can overlap, which limits the other set's size to ``max_partner``.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        tokens = candidates.selectExpr("node", "bigint(size(tokens)) AS size", "tokens")
        tokens = tokens.select("node", "size", F.explode("tokens").alias("token"))
        shared_tokens = materialize(
            tokens.groupBy("token").count().filter("count > 1"), "shared-tokens"
        )
        node_window = Window.partitionBy("node")
        ranked = tokens.join(shared_tokens, "token").withColumns(
            {
                "from_here": F.row_number()
                .over(node_window.orderBy(F.desc("count"), "token"))
                .cast("bigint"),
                "unshared": F.col("size") - F.count("*").over(node_window),
                "locality": F.min("token").over(node_window),
            }
        )
        max_partner_expr = f"from_here * {numerator + denominator} div {numerator} - size AS max_partner"
        ranked = ranked.filter(
            denominator * F.col("from_here") >= numerator * F.col("size")
        )
        return ranked.selectExpr(
            "node", "token", "size", max_partner_expr, "locality", "unshared"
        )

    def _place_in_shards(self, rare_tokens: DataFrame) -> DataFrame:
        """Assign each set an offset (``place``) and a ``shard`` in MinHash order, which tends to co-locate similar sets."""
        weight = F.col("size") + _SET_WEIGHT
        sets = rare_tokens.select("node", "size", "locality", "unshared").distinct()
        with_offsets = with_running_totals(
            sets, ["locality", "unshared", "node"], {"place": weight}
        )
        # Assign each set by its midpoint, so that a very large set gets its own shard.
        return with_offsets.select(
            "node",
            "place",
            F.floor((F.col("place") - weight / 2) / self.shard_tokens).alias("shard"),
        )

    def _visit(
        self,
        sharded_sets: DataFrame,
        routes: DataFrame,
        join: _TreeJoin,
        schema: str,
        at_home: bool = True,
    ) -> DataFrame:
        """Apply ``join`` to each shard and the probe sets routed to it. If ``at_home``, also self-join each shard."""
        probe_side = sharded_sets.drop("shard").join(routes, "node")
        build_side = (
            sharded_sets
            if at_home
            else sharded_sets.join(
                routes.select("shard").distinct(), "shard", "left_semi"
            )
        )
        join_shard = partial(
            _join_shard,
            join=join,
            threshold=self._ratio,
            tokens=self.shard_tokens,
            at_home=at_home,
        )
        return probe_shards(build_side, probe_side, "place", join_shard, schema)


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(whole_text(text_col))


def _row_sort_key() -> Column:
    """Return the sort key for rows within a group: id ascending, nulls last, with ties broken by text hash."""
    return F.struct(F.isnull("doc_id").alias("nameless"), *_ROW_KEY)


def _size_bound_aggregates() -> list[Column]:
    """Return the top-level index aggregates per token and shard: minimum set size and maximum ``max_partner``."""
    return [F.min("size").alias("least"), F.max("max_partner").alias("most")]


def _passes_size_filter() -> Column:
    return F.expr("least <= max_partner AND size <= most")


def _route_to_previous_shard(postings: DataFrame) -> DataFrame:
    """For each rare token of a set, route the set to the nearest preceding shard that also contains the token."""
    shard_index = postings.groupBy("token", "shard").agg(*_size_bound_aggregates())
    shard_index = shard_index.withColumn(
        "home", F.lead("shard").over(Window.partitionBy("token").orderBy("shard"))
    )
    matches = postings.withColumnRenamed("shard", "home").join(
        shard_index, ["token", "home"]
    )
    return matches.filter(_passes_size_filter()).select("node", "shard").distinct()


def _route_to_earlier_shards(postings: DataFrame) -> DataFrame:
    """For each rare token of a set, route the set to every preceding shard that also contains the token."""
    shard_index = materialize(
        postings.groupBy("token", "shard").agg(*_size_bound_aggregates()), "hosts"
    )
    matches = postings.withColumnRenamed("shard", "home").join(shard_index, "token")
    return (
        matches.filter(_passes_size_filter() & F.expr("shard < home"))
        .select("node", "shard")
        .distinct()
    )


def _route_to_remaining_shards(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Route each set to the other shards in which a member of a larger group shares one of its rare tokens."""
    group_sizes = materialize(groups.groupBy("group").count(), "group-sizes")
    group_ranks = groups.join(group_sizes, "group").select(
        "node", F.struct("count", "group").alias("standing")
    )
    postings = materialize(postings.join(group_ranks, "node"), "standings")
    spans_groups_and_shards = F.expr(
        "min(standing.group) < max(standing.group) AND min(shard) < max(shard)"
    )
    cross_group_tokens = (
        postings.groupBy("token")
        .agg(spans_groups_and_shards.alias("contested"))
        .filter("contested")
        .select("token")
    )
    postings = materialize(
        postings.join(materialize(cross_group_tokens, "contested"), "token"),
        "contested-postings",
    )

    shard_index = postings.groupBy("token", "shard").agg(
        *_size_bound_aggregates(), F.max("standing").alias("top")
    )
    matches = postings.withColumnRenamed("shard", "home").join(
        materialize(shard_index, "hosts"), "token"
    )
    return (
        matches.filter(
            _passes_size_filter() & F.expr("shard != home AND top > standing")
        )
        .select("node", "shard")
        .distinct()
    )


def _summarize_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        digests = sets.digests()
        summary_cols = {
            "n_shingles": sets.sizes,
            "digest": pa.array(digests, pa.binary()),
            "set_key": compute_set_keys(digests),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **summary_cols}
        )


def _extract_tokens(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {"node": batch["node"], "tokens": to_list_array(sets.tokens, sets.sizes)}
        )


def _join_shard(
    residents: pa.Table,
    visitors: Iterable[pa.Table],
    join: _TreeJoin,
    threshold: Fraction,
    tokens: int,
    at_home: bool,
) -> Iterator[pa.RecordBatch]:
    if at_home:
        yield join(residents, residents, threshold)
    for batch in visitors:
        for start, stop in split_by_weight(
            pc.list_value_length(batch["tokens"]).to_numpy() + _SET_WEIGHT, tokens
        ):
            yield join(residents, batch.slice(start, stop - start), threshold)


def _to_shingle_set_pair(
    hosts: pa.Table, guests: pa.Table
) -> tuple[ShingleSets, ShingleSets]:
    def to_shingle_sets(table: pa.Table) -> ShingleSets:
        sizes = pc.list_value_length(table["tokens"]).to_numpy().astype(np.int64)
        return ShingleSets(pc.list_flatten(table["tokens"]).to_numpy(), sizes)

    left = to_shingle_sets(hosts)
    return left, left if guests is hosts else to_shingle_sets(guests)


def _link_groups(
    hosts: pa.Table, guests: pa.Table, threshold: Fraction
) -> pa.RecordBatch:
    left, right = _to_shingle_set_pair(hosts, guests)
    src, dst = find_spanning_edges(
        left, hosts["group"].to_numpy(), right, guests["group"].to_numpy(), threshold
    )
    return pa.record_batch({"a": src, "b": dst})


def _count_links(
    hosts: pa.Table, guests: pa.Table, threshold: Fraction
) -> pa.RecordBatch:
    nodes, copy_counts = (
        np.append(hosts[name].to_numpy(), guests[name].to_numpy())
        for name in ("node", "copies")
    )
    link_counts = np.zeros(len(nodes), np.int64)
    for left_indices, right_indices in find_similar_pairs(
        *_to_shingle_set_pair(hosts, guests), threshold
    ):
        np.add.at(link_counts, left_indices, copy_counts[len(hosts) + right_indices])
        np.add.at(link_counts, len(hosts) + right_indices, copy_counts[left_indices])
    return pa.record_batch(
        {"node": nodes[link_counts > 0], "n_links": link_counts[link_counts > 0]}
    )
