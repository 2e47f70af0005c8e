"""Dashboard filters on program and level, both optional. In results, a null filter column means all values."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.model import DIM_SEMESTER
from termwise.operators.frames import label_rows
from termwise.records import LEVEL_COL
from termwise.warehouse import Warehouse

FILTER_COLUMNS = ("carrera", LEVEL_COL)


@dataclass(frozen=True)
class Filter:
    """The values selected in the dashboard's two menus. ``None`` or an empty string leaves a filter unset."""

    carrera: str | None = None
    semestre: int | str | None = None

    def chosen(self) -> dict[str, str | int]:
        """Return the filter values that are set, keyed by column name."""
        try:
            level = None if self.semestre in (None, "") else int(self.semestre)
        except ValueError:
            raise ValueError(
                f"semestre must be a whole number, not {self.semestre!r}"
            ) from None
        return {
            name: value
            for name, value in zip(FILTER_COLUMNS, (self.carrera or None, level))
            if value is not None
        }


class FilterSelection:
    """The filters to evaluate: a single filter (``only``) applied before any shuffle, or all filters in one pass."""

    def __init__(self, warehouse: Warehouse, only: Filter | None = None):
        self._warehouse = warehouse
        self._is_single = only is not None
        self._chosen = only.chosen() if only else {}

    @property
    def scopes(self) -> list[tuple[str, ...]]:
        """The grouping sets: each combination of columns that the filters constrain."""
        return (
            [tuple(self._chosen)]
            if self._is_single
            else [FILTER_COLUMNS, ("carrera",), (LEVEL_COL,), ()]
        )

    def facts(self, *required: str, optional: Collection[str] = ()) -> DataFrame:
        """Return the facts that have a program and a level and match the selection, with the requested attributes."""
        facts = self._warehouse.facts(*FILTER_COLUMNS, *required, optional=optional)
        for name, value in self._chosen.items():
            facts = facts.filter(F.col(name) == value)
        return facts

    def filters(self) -> DataFrame:
        """Return one row per filter, including filters that match no facts."""
        programs = get_program_options(self._warehouse)
        selected_or_all = label_rows(
            programs.sparkSession, "carrera", [self._chosen.get("carrera")]
        )
        if self._is_single:
            return selected_or_all.withColumn(
                LEVEL_COL, F.lit(self._chosen.get(LEVEL_COL)).cast("int")
            )
        levels = get_level_options(self._warehouse).agg(
            F.expr(f"array_append(collect_list({LEVEL_COL}), int(NULL))")
        )
        programs = programs.unionByName(selected_or_all).withColumn(
            "levels", levels.scalar()
        )
        return programs.selectExpr("carrera", f"explode(levels) AS {LEVEL_COL}")

    def spread(self, base_totals: DataFrame) -> DataFrame:
        """Explode totals by program and level into one row for each filter that they match.

        A row with null measures is appended per filter, so every filter appears in downstream aggregations.
        """
        scope_structs_sql = ", ".join(
            f"struct({', '.join(f'if({name in scope}, {name}, NULL) AS {name}' for name in FILTER_COLUMNS)})"
            for scope in self.scopes
        )
        measure_cols = [
            name for name in base_totals.columns if name not in FILTER_COLUMNS
        ]
        exploded_df = base_totals.selectExpr(
            f"inline(array({scope_structs_sql}))", *measure_cols
        )
        return exploded_df.unionByName(self.filters(), allowMissingColumns=True)


def get_program_options(warehouse: Warehouse) -> DataFrame:
    return warehouse["d_carrera"].selectExpr("etiqueta AS carrera").distinct()


def get_level_options(warehouse: Warehouse) -> DataFrame:
    return warehouse[DIM_SEMESTER].select(LEVEL_COL).distinct()


def get_menu_options(warehouse: Warehouse) -> DataFrame:
    """Return the options for both menus with their sort position: programs by label, levels by number."""
    programs = get_program_options(warehouse).selectExpr(
        "'carreras' AS filtro", "carrera AS valor", f"0 AS {LEVEL_COL}"
    )
    levels = get_level_options(warehouse).selectExpr(
        "'semestres' AS filtro", f"string({LEVEL_COL}) AS valor", LEVEL_COL
    )
    position = F.row_number().over(
        Window.partitionBy("filtro").orderBy(LEVEL_COL, "valor")
    )
    return programs.unionByName(levels).select(
        "filtro", "valor", position.alias("position")
    )
