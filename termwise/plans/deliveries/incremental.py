"""Incremental standardization of enrollments, and restatement of the money measures affected by deliveries.

Standardization is independent per student, so reprocessing all records of only the students with
deliveries gives exactly the same result as a full run.
"""

from pyspark.sql import DataFrame

from termwise.model import DEBT_COLUMN, LOSS_COLUMN
from termwise.operators.frames import union_all
from termwise.operators.joins import semi_join_batch
from termwise.plans.cleaning.standardize import filter_identified, standardize
from termwise.plans.modeling.money import with_projected_loss, with_running_debt
from termwise.records import (
    DELIVERY_SCHEMA,
    ENROLLMENT_KEY,
    LEVEL_COL,
    RAW_FIELDS,
    ROW_COL,
    STANDARDIZED_SCHEMA,
    STUDENT_COL,
    UNKNOWN_NUMBER,
)
from termwise.sources.datasets import DELIVERIES_TABLE, HISTORY_TABLE
from termwise.sources.keyed_table import KeyedTable
from termwise.sources.storage import materialize

# Added to a delivery's id so that it sorts after every 64-bit row position in the history.
_DELIVERY_ROW_OFFSET = 2**64


class StandardizedTable:
    """Standardized enrollments built from the raw ``history`` and later deliveries, stored under ``base_path``.

    The raw records are stored alongside, bucketed by student, so a batch reads only the buckets it needs.
    """

    def __init__(self, history: DataFrame, base_path: str):
        spark = history.sparkSession
        schema = f"origin string, origin_id bigint, {STANDARDIZED_SCHEMA}"
        self._history = history
        self._records = KeyedTable(
            spark, f"{base_path}/history", history.schema, bucket_by=STUDENT_COL
        )
        self._applied = KeyedTable(
            spark, f"{base_path}/deliveries", DELIVERY_SCHEMA, bucket_by=STUDENT_COL
        )
        self.table = KeyedTable(
            spark, f"{base_path}/enrollments", schema, [STUDENT_COL]
        )

    def create(self) -> None:
        """Standardize and store the history if the table does not exist yet."""
        if not self.table.is_created():
            self._records.overwrite(self._history)
            self.table.overwrite(
                standardize(_select_history_records(self._history)).drop(ROW_COL),
                partitioned=True,
            )

    def apply(self, deliveries: DataFrame) -> None:
        """Recompute and replace the rows of every student with a delivery that has not been applied yet."""
        applied = materialize(self._applied.rows_for(deliveries), "applied")
        new_deliveries = materialize(
            deliveries.join(applied, "novedad_id", "left_anti").distinct(), "fresh"
        )
        student_deliveries = semi_join_batch(
            applied, new_deliveries, [STUDENT_COL]
        ).unionByName(new_deliveries)
        records = union_all(
            [
                _select_history_records(self._records.rows_for(new_deliveries)),
                _select_delivery_records(student_deliveries),
            ]
        )
        affected_records = materialize(records, "touched-records")
        self.table.write(standardize(affected_records).drop(ROW_COL), partitioned=True)
        # Mark deliveries as applied last: if the job fails between the writes, the next run reprocesses the same students.
        self._applied.write(new_deliveries)


def compute_restatements(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return enrollments that deliveries insert or whose debt or projected loss they change, with old and new values.

    A delivery for one level can restate the debt of later levels that have no delivery of their own.
    """
    deliveries = filter_identified(deliveries)
    history_records = semi_join_batch(
        _select_history_records(history), deliveries, [STUDENT_COL]
    )
    affected_records = materialize(
        history_records.unionByName(_select_delivery_records(deliveries.distinct())),
        "touched-records",
    )

    def compute_measures(records: DataFrame, prefix: str) -> DataFrame:
        enrollments = standardize(records, identified_only=True)
        measures = with_projected_loss(with_running_debt(enrollments)).filter(
            f"{LEVEL_COL} != {UNKNOWN_NUMBER}"
        )
        return measures.selectExpr(
            *ENROLLMENT_KEY,
            f"{DEBT_COLUMN} AS {prefix}_debt",
            f"{LOSS_COLUMN} AS {prefix}_loss",
        )

    old = compute_measures(
        affected_records.filter(f"origin = '{HISTORY_TABLE}'"), "old"
    )
    new = compute_measures(affected_records, "new")
    changed = new.join(old, list(ENROLLMENT_KEY), "left").filter(
        "NOT (old_debt <=> new_debt AND old_loss <=> new_loss)"
    )
    change_expr = "if(old_debt IS NULL, 'inserted', 'restated') AS change"
    return changed.selectExpr(
        *ENROLLMENT_KEY, change_expr, "old_debt", "new_debt", "old_loss", "new_loss"
    )


def _select_history_records(history: DataFrame) -> DataFrame:
    return history.selectExpr(
        f"'{HISTORY_TABLE}' AS origin", f"{ROW_COL} AS origin_id", ROW_COL, *RAW_FIELDS
    )


def _select_delivery_records(deliveries: DataFrame) -> DataFrame:
    row_position_expr = f"novedad_id + {_DELIVERY_ROW_OFFSET} AS {ROW_COL}"
    return deliveries.selectExpr(
        f"'{DELIVERIES_TABLE}' AS origin",
        "novedad_id AS origin_id",
        row_position_expr,
        *RAW_FIELDS,
    )
