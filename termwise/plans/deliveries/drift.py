"""Distribution drift detection between weekly delivery batches and the history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.model import TEXT_LOOKUPS
from termwise.plans.profiling.columns import count_labels
from termwise.sources.storage import materialize


def compute_label_drift(
    history_df: DataFrame,
    deliveries_df: DataFrame,
    fields: Sequence[str] = TEXT_LOOKUPS,
) -> DataFrame:
    """Compute label drift from the history per batch (``lote``) and field, and the label whose share grew most.

    ``shift_pct`` is the total variation distance: the percentage of the batch's records that would have
    to change label for the two distributions to match. This detects a feed that renames or drops a
    label before the change reaches the dimension tables.
    """
    deliveries_df = materialize(
        deliveries_df.select("novedad_id", "lote", *fields).distinct(), "deliveries"
    )
    batch_sizes_df = materialize(
        deliveries_df.groupBy("lote").agg(F.count("*").alias("deliveries")),
        "lote-sizes",
    )
    baseline_df = count_labels(history_df, fields).selectExpr(
        "catalogo", "label", f"records / {history_df.count()} AS usual"
    )
    share_deltas_df = (
        count_labels(deliveries_df, fields, "lote")
        .join(baseline_df, ["catalogo", "label"], "left")
        .join(batch_sizes_df, "lote")
        .withColumn("gain", F.expr("records / deliveries - coalesce(usual, 0)"))
    )
    return share_deltas_df.groupBy(
        "lote", F.col("catalogo").alias("field"), "deliveries"
    ).agg(
        F.expr("100 * sum(greatest(gain, 0)) AS shift_pct"),
        F.expr("sum(if(usual IS NULL, records, 0)) AS unseen_records"),
        F.expr("min_by(label, struct(-gain, label)) AS top_gainer"),
    )
