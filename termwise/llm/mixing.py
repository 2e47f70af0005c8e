"""Mix sources to target weights, using only DataFrame functions.

Every document gets a pseudorandom hash key. A source's word budget is filled by full epochs and then
one partial epoch, which takes documents in key order until the prefix sum of their sizes reaches
the budget and truncates the last one at a word boundary. Only keys and sizes are sorted, so the sort
does not shuffle the texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termwise.llm.corpus import (
    WHITESPACE_CHARS,
    pack_rows,
    repartition_if_small,
    unpack_rows,
    whole_text,
)
from termwise.operators.joins import broadcast_if_small, join_null_safe
from termwise.operators.numbering import with_row_numbers, with_running_totals
from termwise.sources.storage import materialize


@dataclass(frozen=True)
class Mixture:
    """Splits a budget of ``volume`` times the corpus word count across sources by weight.

    Each source is capped at ``max_epochs`` times its own size, and any excess is redistributed to the
    others by weight. ``weights`` is either a mapping from source to weight (0 for unlisted sources) or
    a sequence cycled over the sources in code point order, nulls last. Null is treated as a regular
    source. A text that is null or has no words has size 0 and is never sampled. Duplicate rows count
    as separate documents. Empty input gives empty output, and results are deterministic.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``source``.

        The words taken from a source sum to its target, rounded down. Other input columns are ignored.
        """
        allocations_df = self._shares(docs)
        words_taken = F.col("epochs") * F.col("size") + F.col("extra")
        return allocations_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
            "source",
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return the mix with the columns of ``docs``: one row per use of a document, truncated for partial uses."""
        allocations_df = materialize(
            self._shares(docs).select("source", "key", "size", "epochs", "extra"),
            "shares",
        )
        last_key = F.max(F.when(F.col("extra") > 0, F.col("key"))).alias("last_key")
        cutoffs_df = broadcast_if_small(
            materialize(
                allocations_df.groupBy("source", "epochs").agg(last_key), "cuts"
            )
        )
        boundary_df = join_null_safe(
            allocations_df.drop("epochs"), cutoffs_df, ["source"]
        ).filter("key = last_key AND extra > 0")
        boundary_df = broadcast_if_small(
            materialize(boundary_df.select("source", "key", "size", "extra"), "at-cut")
        )

        text = F.col("doc.text")
        keyed_df = pack_rows(docs).filter(text.rlike(f"[^{WHITESPACE_CHARS}]"))
        keyed_df = keyed_df.withColumns(
            {"source": F.col("doc.source"), "key": self._key(F.col("doc.doc_id"), text)}
        )
        num_copies = F.expr("int(epochs) + if(key < last_key, 1, 0)")
        full_docs_df = join_null_safe(keyed_df, cutoffs_df, ["source"]).select(
            "doc", F.explode(F.array_repeat(F.lit(0), num_copies))
        )

        last_docs_df = join_null_safe(
            keyed_df, boundary_df, ["source", "key"], "left_semi"
        ).dropDuplicates(["source", "key"])
        prefix_pattern = F.format_string(
            f"^(?:[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++){{%d}}+", "extra"
        )
        truncated_text = F.when(
            F.col("extra") < F.col("size"), F.regexp_substr(text, prefix_pattern)
        ).otherwise(text)
        return full_docs_df.select("doc.*").union(
            unpack_rows(
                join_null_safe(last_docs_df, boundary_df, ["source", "key"]),
                truncated_text,
            )
        )

    def _key(self, doc_id: Column, text: Column) -> Column:
        return F.xxhash64(F.lit(self.seed), doc_id, text)

    def _shares(self, docs: DataFrame) -> DataFrame:
        """Return each row with its source's full ``epochs`` and the ``extra`` words it adds to the partial epoch."""
        sizes_df = repartition_if_small(docs).select(
            "doc_id",
            "source",
            F.regexp_count(whole_text("text"), F.lit(f"[^{WHITESPACE_CHARS}]+"))
            .cast("bigint")
            .alias("size"),
            self._key(F.col("doc_id"), F.col("text")).alias("key"),
            # Sort tiebreaker for duplicate rows, which share a key. Their relative order does not affect the result.
            F.monotonically_increasing_id().alias("serial"),
        )
        sizes_df = materialize(sizes_df, "sizes")
        targets_df = self._targets(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        budgets_df = targets_df.withColumn("budget", F.floor("target")).withColumns(
            {
                "epochs": F.expr("budget div greatest(source_size, 1)"),
                "rest": F.expr("budget % greatest(source_size, 1)"),
            }
        )
        budgets_df = broadcast_if_small(materialize(budgets_df, "budgets"))
        allocations_df = join_null_safe(
            _with_preceding_word_count(sizes_df), budgets_df, ["source"]
        )
        return allocations_df.withColumn(
            "extra", F.expr("greatest(0, least(size, rest - before))")
        )

    def _targets(self, sources_df: DataFrame) -> DataFrame:
        """Add ``target``: the lesser of a source's cap and its weight times a scale factor that fills the volume.

        This is water-filling: sources reach their caps in order of cap per weight. Assuming that any prefix of
        that order is capped gives a lower bound on the scale factor, and the largest of these bounds is exact.
        """
        sources_df = self._with_weights(materialize(sources_df, "sources"))
        sources_df = sources_df.withColumn(
            "cap", F.col("source_size") * float(self.max_epochs)
        )
        sort_keys = [F.try_divide("cap", "weight").asc_nulls_last(), F.col("source")]
        totals_df = with_running_totals(
            sources_df,
            sort_keys,
            {"words": F.col("source_size"), "weights": F.col("weight")},
        )
        remaining = self.volume * F.col("final_words") - self.max_epochs * (
            F.col("words") - F.col("source_size")
        )
        scale = totals_df.agg(
            F.max(
                F.try_divide(
                    remaining, F.expr("double(final_weights - weights + weight)")
                )
            )
        ).first()[0]
        target = F.least("cap", F.col("weight").cast("double") * (scale or 0.0))
        return sources_df.select("source", "source_size", target.alias("target"))

    def _with_weights(self, sources_df: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(F.col("source").eqNullSafe(name), weight)
                for name, weight in self.weights.items()
            )
            weight = F.coalesce(*cases, F.lit(0))
        else:
            sources_df = with_row_numbers(
                sources_df, [F.asc_nulls_last("source")], "turn"
            )
            weight = F.lit(list(map(float, self.weights)))[
                ((F.col("turn") - 1) % len(self.weights)).cast("int")
            ]
        return sources_df.withColumn("weight", weight.cast("decimal(18, 9)"))


def _with_preceding_word_count(sizes_df: DataFrame) -> DataFrame:
    """Add ``before``: the word count of the source's documents with lower keys. Large sources span many partitions."""
    partitioned_df = sizes_df.repartitionByRange("source", "key", "serial").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col(column)

    totals_df = partitioned_df.groupBy("source", "range").agg(
        F.sum("size").alias("words")
    )
    offsets_df = totals_df.withColumn(
        "offset", sum_preceding("words", Window.partitionBy("source").orderBy("range"))
    )
    offsets_df = broadcast_if_small(materialize(offsets_df.drop("words"), "offsets"))
    local_offset = sum_preceding(
        "size", Window.partitionBy("source", "range").orderBy("key", "serial")
    )
    return join_null_safe(partitioned_df, offsets_df, ["source", "range"]).withColumn(
        "before", F.col("offset") + local_offset
    )
