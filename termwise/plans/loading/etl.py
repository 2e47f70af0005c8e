"""End-to-end ETL pipeline that builds the warehouse from a folder of source files in resumable stages.

Under the output folder, ``matriculas.parquet``, ``standardized`` and ``model`` hold each stage's
output, ``quarantine`` the rejected data, ``warehouse`` the twelve tables, and ``progress.json``
the completed stages with their row counts.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from termwise.model import FACT_ENROLLMENT, LOAD_TIERS, TABLES
from termwise.operators.constraints import (
    REJECTION_SCHEMA,
    get_rejected_rows,
    validate_constraints,
)
from termwise.operators.frames import count_rows, run_concurrently, union_all
from termwise.operators.joins import broadcast_if_small
from termwise.plans.cleaning.standardize import AgeLimits, standardize, unidentified
from termwise.plans.loading.ingest import (
    ingest_extracts,
    ingest_named_extracts,
    ingest_workbooks,
)
from termwise.plans.loading.store import WarehouseStore
from termwise.plans.modeling.money import LossAssumptions
from termwise.plans.modeling.star import build_star
from termwise.sources import storage
from termwise.sources.datasets import read_history

log = logging.getLogger(__name__)

STAGES = ("convert", "standardize", "model", "check", "load_dimensions", "load_facts")

INGESTERS = {
    "xlsx": ingest_workbooks,
    "csv": ingest_named_extracts,
    "positional-csv": ingest_extracts,
}
_FACT_TIER = len(LOAD_TIERS) - 1

RowCounts = dict[str, int]


class StageFailed(RuntimeError):
    """Raised when a build stage fails. Earlier stages remain marked as completed."""


@dataclass(frozen=True)
class WarehouseBuild:
    """Builds the warehouse from the workbooks or CSV extracts under ``source``.

    ``numbered`` indicates that each file name starts with the file's id. ``database`` and ``buckets``
    are passed to the :class:`WarehouseStore`. If ``allow_empty`` is false and no fact row passes
    validation, the build fails before replacing the warehouse.
    """

    spark: SparkSession
    source: str
    output: str
    run_date: date
    file_format: Literal["xlsx", "csv", "positional-csv"] = "xlsx"
    numbered: bool = False
    database: str | None = None
    buckets: int | None = None
    ages: AgeLimits = AgeLimits()
    assumptions: LossAssumptions = LossAssumptions()
    allow_empty: bool = True

    @property
    def store(self) -> WarehouseStore:
        return WarehouseStore(self.spark, f"{self.output}/warehouse", self.database)

    def run(
        self, resume: bool = False, stop_after: str = STAGES[-1]
    ) -> dict[str, RowCounts]:
        """Run the stages in order and return the row counts of each completed stage.

        With ``resume``, stages completed by an earlier run of the same build are skipped. A stage
        is checkpointed only after all its output is committed, and it overwrites that output, so an
        interrupted stage is safe to rerun.
        """
        requested_stages = STAGES[: STAGES.index(stop_after) + 1]
        finished = self._read_progress() if resume else {}
        self._write_progress(finished)
        stage_fns = (
            self._convert,
            self._standardize,
            self._model,
            self._check,
            self._load_dimensions,
            self._load_facts,
        )
        for stage, stage_fn in zip(requested_stages, stage_fns):
            if stage in finished:
                log.info("Stage %s is already finished", stage)
                continue
            try:
                finished[stage] = count_rows(stage_fn())
            except Exception as error:
                raise StageFailed(f"Stage {stage} failed: {error}") from error
            self._write_progress(finished)
            log.info("Stage %s finished: %s", stage, finished[stage])
        return finished

    def rejected_rows(self) -> DataFrame:
        """Return the quarantined model rows: ``tabla``, ``key``, ``outcome`` and the ``record`` as JSON."""
        return union_all(map(self._rejected, range(len(LOAD_TIERS))))

    def _convert(self) -> Mapping[str, DataFrame]:
        ingested = INGESTERS[self.file_format](
            self.spark, self.source, self.output, self.numbered
        )
        return {"records": ingested.records, "quarantined": ingested.quarantined}

    def _standardize(self) -> Mapping[str, DataFrame]:
        raw_df = read_history(self.spark, self.output)
        return {
            "enrollments": storage.write_table(
                standardize(raw_df, self.ages), f"{self.output}/standardized"
            )
        }

    def _model(self) -> Mapping[str, DataFrame]:
        standardized_df = self.spark.read.parquet(f"{self.output}/standardized")
        write_tasks = {
            name: partial(storage.write_table, df, f"{self.output}/model/{name}")
            for name, df in build_star(standardized_df, self.run_date, self.assumptions)
            .tables()
            .items()
        }
        quarantine_path = f"{self.output}/quarantine/unidentified"
        write_tasks["unidentified"] = partial(
            storage.write_table, unidentified(standardized_df), quarantine_path
        )
        return dict(
            zip(write_tasks, run_concurrently(self.spark, write_tasks.values()))
        )

    def _check(self) -> Mapping[str, DataFrame]:
        """Validate parent tables first, so rows that reference a quarantined row are also quarantined."""
        parent_tables = {}
        for tier, table_names in enumerate(LOAD_TIERS):
            validated_tables = validate_constraints(
                {name: self._modelled(name) for name in table_names}, parent_tables
            )
            storage.write_table(
                get_rejected_rows(validated_tables), self._rejected_path(tier)
            )
            parent_tables |= self._accepted(tier)
        return {"quarantined": self.rejected_rows()}

    def _load_dimensions(self) -> Mapping[str, DataFrame]:
        if (
            not self.allow_empty
            and self._accepted(_FACT_TIER)[FACT_ENROLLMENT].isEmpty()
        ):
            raise ValueError(f"No record can be loaded; see {self.output}/quarantine")
        self.store.recreate(self.buckets)
        return self._load(
            {
                name: df
                for tier in range(_FACT_TIER)
                for name, df in self._accepted(tier).items()
            }
        )

    def _load_facts(self) -> Mapping[str, DataFrame]:
        return self._load(self._accepted(_FACT_TIER))

    def _load(self, tables: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
        self.store.load(tables)
        warehouse = self.store.read()
        return {name: warehouse[name] for name in tables}

    def _modelled(self, name: str) -> DataFrame:
        return storage.read_table(
            self.spark, f"{self.output}/model/{name}", TABLES[name].unrounded_schema
        )

    def _accepted(self, tier: int) -> dict[str, DataFrame]:
        rejected_df = broadcast_if_small(self._rejected(tier).select("tabla", "key"))
        accepted_tables = {}
        for name in LOAD_TIERS[tier]:
            key = TABLES[name].key
            rejected_keys_df = rejected_df.filter(f"tabla = '{name}'").selectExpr(
                f"key AS {key}"
            )
            accepted_tables[name] = self._modelled(name).join(
                rejected_keys_df, key, "left_anti"
            )
        return accepted_tables

    def _rejected(self, tier: int) -> DataFrame:
        return storage.read_table(
            self.spark, self._rejected_path(tier), REJECTION_SCHEMA
        )

    def _rejected_path(self, tier: int) -> str:
        return f"{self.output}/quarantine/rows/tier={tier}"

    def _identity(self) -> dict[str, str]:
        param_names = (
            "source",
            "run_date",
            "file_format",
            "numbered",
            "buckets",
            "ages",
            "assumptions",
        )
        return {name: str(getattr(self, name)) for name in param_names}

    def _read_progress(self) -> dict[str, RowCounts]:
        """Return the completed stages, ignoring a progress file that is corrupt or has different build parameters."""
        try:
            progress = json.loads(
                storage.read_metadata_file(self.spark, f"{self.output}/progress.json")
                or ""
            )
        except json.JSONDecodeError:
            return {}
        return progress["finished"] if progress["build"] == self._identity() else {}

    def _write_progress(self, finished: Mapping[str, RowCounts]) -> None:
        progress = json.dumps(
            {"build": self._identity(), "finished": finished}, indent=2
        )
        storage.write_metadata_file(
            self.spark, f"{self.output}/progress.json", progress
        )
