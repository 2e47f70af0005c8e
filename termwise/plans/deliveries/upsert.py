"""Maintain the current raw record of every enrollment by upserting deliveries."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.operators.dedup import first_per_group
from termwise.operators.frames import empty_frame, run_concurrently, union_all
from termwise.records import (
    DELIVERY_SCHEMA,
    ENROLLMENT_KEY,
    LEVEL_COL,
    RAW_FIELDS,
    RAW_SCHEMA,
    ROW_COL,
    STUDENT_COL,
)
from termwise.sources.datasets import DELIVERIES_TABLE, HISTORY_TABLE
from termwise.sources.keyed_table import KeyedTable

_SCHEMA = f"{RAW_SCHEMA}, action string, novedad_id bigint, registrado timestamp"
_QUARANTINE_SCHEMA = (
    f"origin string, origin_id bigint, {ROW_COL} bigint, {DELIVERY_SCHEMA}"
)


class CurrentEnrollments:
    """The most recently entered raw record per student and level, stored under ``base_path``.

    Each row stores its entry timestamp (``registrado``), so merges are idempotent and the result does
    not depend on how deliveries are batched or ordered. Records with a null student or level are
    written to ``quarantine`` with their ``origin``: the history or the deliveries.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = KeyedTable(
            spark, f"{base_path}/enrollments", _SCHEMA, ENROLLMENT_KEY
        )
        self.quarantine = KeyedTable(
            spark,
            f"{base_path}/quarantine",
            _QUARANTINE_SCHEMA,
            ["origin_id", "origin"],
        )

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table with the latest record of each enrollment in ``history``, unless it already exists."""
        if not self.table.is_created():
            self._set_aside(history, HISTORY_TABLE, ROW_COL)
            latest = first_per_group(
                history.dropna(subset=ENROLLMENT_KEY), ENROLLMENT_KEY, [F.desc(ROW_COL)]
            )
            metadata_exprs = (
                "'kept' AS action",
                "bigint(NULL) AS novedad_id",
                "timestamp(NULL) AS registrado",
            )
            self.table.overwrite(latest.selectExpr(*RAW_FIELDS, *metadata_exprs))

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert each enrollment's latest delivery if it is new or newer than the stored row; quarantine null keys."""
        latest = first_per_group(
            deliveries.dropna(subset=ENROLLMENT_KEY),
            ENROLLMENT_KEY,
            [F.desc_nulls_last("registrado"), F.desc("novedad_id")],
        )
        stored = self.table.rows_for(deliveries.dropna(subset=ENROLLMENT_KEY))
        stored = stored.selectExpr(
            *ENROLLMENT_KEY,
            "action AS was",
            "struct(registrado, novedad_id) AS to_beat",
        )
        upserts = (
            latest.join(stored, list(ENROLLMENT_KEY), "left")
            .filter("was IS NULL OR struct(registrado, novedad_id) > to_beat")
            .withColumn(
                "action",
                F.expr("if(was IN ('kept', 'updated'), 'updated', 'inserted')"),
            )
            .selectExpr(*RAW_FIELDS, "action", "novedad_id", "registrado")
        )
        writes = [
            lambda: self.table.write(upserts),
            lambda: self._set_aside(deliveries, DELIVERIES_TABLE, "novedad_id"),
        ]
        run_concurrently(deliveries.sparkSession, writes)

    def merge_by_lote(self, deliveries: DataFrame, max_merges: int) -> None:
        """Process a backlog in up to ``max_merges`` sequential merges, each covering whole batches (``lote``)."""
        min_batch, max_batch = deliveries.agg(F.min("lote"), F.max("lote")).first()
        if min_batch is None:
            return
        step = math.ceil((max_batch - min_batch + 1) / max_merges)
        for start in range(min_batch, max_batch + 1, step):
            self.merge(deliveries.filter(f"lote >= {start} AND lote < {start + step}"))

    def _set_aside(self, records: DataFrame, origin: str, id_col: str) -> None:
        null_key_records = records.filter(
            f"{STUDENT_COL} IS NULL OR {LEVEL_COL} IS NULL"
        ).distinct()
        tagged_records = null_key_records.withColumns(
            {"origin": F.lit(origin), "origin_id": F.col(id_col)}
        )
        schema_template = empty_frame(records.sparkSession, _QUARANTINE_SCHEMA)
        self.quarantine.write(
            union_all([schema_template, tagged_records]).to(schema_template.schema)
        )
