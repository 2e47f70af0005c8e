"""Read access to the warehouse, and the dimension joins shared by all reports and analyses."""

from collections.abc import Callable, Collection, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from termwise.functions.dates import half_year, is_valid_date_key
from termwise.model import (
    DIM_CATALOG,
    CATALOG_SCHEMA,
    FACT_ENROLLMENT,
    LOOKUPS,
    PERSON_ID_COLUMN,
    DIM_SEMESTER,
    DIM_STUDENT,
    TABLES,
)
from termwise.operators.dedup import highest_per_group
from termwise.operators.frames import union_all
from termwise.operators.joins import broadcast_if_small
from termwise.records import LEVEL_COL, NO_DATE_KEY
from termwise.sources.datasets import get_table_path
from termwise.sources.storage import exists, read_table

START_DATE_COL = "id_fecha_inicio_semestre"
END = "id_fecha_final_semestre"
DROPOUT_DATE_COL = "id_fecha_desercion"

# Derived columns that this module adds to fact rows.
DROPPED_COL = "dropped"
HALF_YEAR_COL = "half_year"

_AUDIT_COLUMNS = ("id_fecha_creacion", "id_fecha_actualizacion", "activo")


class Warehouse:
    """Access to the twelve warehouse tables by name, each loaded lazily.

    The eight lookups may be stored as separate tables or stacked in ``d_catalogo``; both forms are
    available either way. Lookups and the semester dimension are broadcast when small. The student
    dimension grows with the fact table, so it uses a shuffle join and relies on AQE to handle skewed keys.
    """

    def __init__(self, load_table: Callable[[str], DataFrame], stacked_lookups: bool):
        self._open = cache(load_table)
        self._open_for_join = cache(lambda name: broadcast_if_small(self._open(name)))
        self._stacked_lookups = stacked_lookups

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Warehouse":
        return cls(tables.__getitem__, DIM_CATALOG in tables)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Open a warehouse stored as ``<table>.parquet`` in ``data_dir``."""

        def load_table(name: str) -> DataFrame:
            schema = CATALOG_SCHEMA if name == DIM_CATALOG else TABLES[name].schema
            return read_table(spark, get_table_path(data_dir, name), schema)

        return cls(load_table, exists(spark, get_table_path(data_dir, DIM_CATALOG)))

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> "Warehouse":
        """Open a warehouse registered in a catalog database. Bucketing metadata is only available through the catalog."""
        return cls(
            lambda name: spark.table(f"`{database}`.{name}"), stacked_lookups=False
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name, self._open)

    def tables(self) -> dict[str, DataFrame]:
        """Return all twelve tables in dependency order, parent tables first."""
        return {name: self[name] for name in TABLES}

    def catalog(self) -> DataFrame:
        """Return the union of the eight lookups, with columns ``id_valor``, ``catalogo`` and ``etiqueta``."""
        if self._stacked_lookups:
            return self._open(DIM_CATALOG)
        return union_all(
            self[f"d_{name}"].selectExpr(
                f"id_{name} AS id_valor", f"'{name}' AS catalogo", "etiqueta"
            )
            for name in LOOKUPS
        )

    def facts(self, *required: str, optional: Collection[str] = ()) -> DataFrame:
        """Return the fact table with the ``dropped`` flag and the requested attributes (see :meth:`with_attributes`).

        A fact row counts as a dropout if it has a dropout date, regardless of its dropout reason.
        """
        return self.with_attributes(
            with_dropout_flag(self[FACT_ENROLLMENT]), *required, optional=optional
        )

    def with_attributes(
        self, df: DataFrame, *required: str, optional: Collection[str] = ()
    ) -> DataFrame:
        """Join dimension attributes to ``df`` in the order given. ``df`` must contain the join keys.

        Rows missing a ``required`` attribute are dropped; a missing ``optional`` attribute is null.

        * ``numero_identificacion`` joins the student version that the row references.
        * ``semestre`` adds the level and its tuition, ``valor``.
        * A lookup name adds its label. Student lookups must be listed after ``numero_identificacion``.
        * ``half_year`` adds the term of the start date, if that date is known.
        """
        for attribute in (*required, *optional):
            how = "inner" if attribute in required else "left"
            if attribute == PERSON_ID_COLUMN:
                df = df.join(self[DIM_STUDENT].drop(*_AUDIT_COLUMNS), "id_alumno", how)
            elif attribute == LEVEL_COL:
                df = df.join(
                    self._dimension(DIM_SEMESTER).drop(*_AUDIT_COLUMNS),
                    "id_semestre",
                    how,
                )
            elif attribute == HALF_YEAR_COL:
                df = (
                    df.filter(is_valid_date_key(START_DATE_COL))
                    if how == "inner"
                    else df
                ).withColumn(HALF_YEAR_COL, half_year(START_DATE_COL))
            else:
                lookup_df = self._dimension(f"d_{attribute}").withColumnRenamed(
                    "etiqueta", attribute
                )
                df = df.join(lookup_df, f"id_{attribute}", how)
        return df

    def histories(self, *required: str, optional: Collection[str] = ()) -> DataFrame:
        """Return the most recently loaded fact row per student and level, for levels 1 and above.

        Attributes are joined after deduplication. Rows are partially aggregated before the shuffle, and
        each student ends up with at most one row per level, so per-student windows stay small even under skew.
        """
        facts_df = self.facts(PERSON_ID_COLUMN, LEVEL_COL).filter(f"{LEVEL_COL} >= 1")
        latest_df = highest_per_group(
            facts_df, [PERSON_ID_COLUMN, LEVEL_COL], "id_hecho"
        )
        return self.with_attributes(latest_df, *required, optional=optional)

    def _dimension(self, name: str) -> DataFrame:
        return self._table(name, self._open_for_join)

    def _table(self, name: str, load_table: Callable[[str], DataFrame]) -> DataFrame:
        lookup_name = name.removeprefix("d_")
        is_stacked = self._stacked_lookups and lookup_name in LOOKUPS
        return (
            get_lookup_table(load_table(DIM_CATALOG), lookup_name)
            if is_stacked
            else load_table(name)
        )


def student_history_window() -> WindowSpec:
    """Return a window for :meth:`Warehouse.histories`, partitioned by student and ordered by level."""
    return Window.partitionBy(PERSON_ID_COLUMN).orderBy(LEVEL_COL)


def get_lookup_table(catalog: DataFrame, name: str) -> DataFrame:
    """Extract one lookup from the stacked catalog, with columns ``id_<name>`` and ``etiqueta``."""
    return catalog.filter(f"catalogo = '{name}'").selectExpr(
        f"id_valor AS id_{name}", "etiqueta"
    )


def with_dropout_flag(facts: DataFrame) -> DataFrame:
    """Add the ``dropped`` flag, which is never null and supports predicate pushdown."""
    return facts.withColumn(
        DROPPED_COL,
        F.expr(
            f"{DROPOUT_DATE_COL} IS NOT NULL AND {DROPOUT_DATE_COL} != {NO_DATE_KEY}"
        ),
    )
