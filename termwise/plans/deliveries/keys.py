"""Resolve delivered labels to warehouse surrogate keys and assign keys to new labels."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.parsing import parse_number
from termwise.functions.text import clean_label
from termwise.model import (
    FACT_LOOKUPS,
    LOOKUPS,
    PERSON_ID_COLUMN,
    DIM_SEMESTER,
    DIM_STUDENT,
)
from termwise.operators.frames import unpivot_columns, union_all
from termwise.operators.joins import broadcast_if_small
from termwise.operators.numbering import with_row_numbers
from termwise.operators.skew import skew_aware_left_join
from termwise.plans.cleaning.standardize import parse_valid_tuition, fill_sentinels
from termwise.plans.modeling.dimensions import with_lookup_keys
from termwise.records import LEVEL_COL, STUDENT_COL, UNKNOWN_NUMBER, UNRESOLVED_KEY
from termwise.warehouse import Warehouse

_DELIVERY_KEYS = ("id_alumno", "id_carrera", "id_semestre", "id_motivo", "id_jornada")


def build_label_columns(lookup_names: Iterable[str]) -> dict[str, Column]:
    """Map each lookup name to an expression that normalizes its raw label to the warehouse format."""
    stratum = F.coalesce(
        parse_number("estrato").try_cast("int"), F.lit(UNKNOWN_NUMBER)
    ).cast("string")
    return {
        name: stratum if name == "estrato" else clean_label(name)
        for name in lookup_names
    }


def deduplicate_labels(catalog: DataFrame) -> DataFrame:
    """Deduplicate ``catalog`` to the lowest key per lookup and label, so that joins cannot fan out."""
    return catalog.groupBy("catalogo", "etiqueta").agg(
        F.min("id_valor").alias("id_valor")
    )


def extend_lookups(catalog: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Append newly delivered labels to ``catalog``, assigning keys after each lookup's maximum key.

    New labels are ordered by the first batch (``lote``) they appear in, so adding batches one at a
    time gives the same keys as adding them together.
    """
    delivered_labels = deliveries.select(
        "lote", unpivot_columns(build_label_columns(LOOKUPS), "catalogo", "etiqueta")
    )
    delivered_labels = delivered_labels.groupBy("catalogo", "etiqueta").agg(
        F.min("lote").alias("first_lote")
    )
    new_labels = delivered_labels.join(catalog, ["catalogo", "etiqueta"], "left_anti")
    max_keys = catalog.groupBy("catalogo").agg(F.max("id_valor").alias("highest"))
    ranked_labels = with_row_numbers(
        new_labels, ["first_lote", "etiqueta"], "rank", restart_on="catalogo"
    )
    new_entries = ranked_labels.join(
        broadcast_if_small(max_keys), "catalogo", "left"
    ).selectExpr(
        "catalogo", "coalesce(highest, 0) + rank AS id_valor", "etiqueta", "first_lote"
    )
    return union_all([new_entries, catalog])


def resolve_delivery_keys(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Return each delivery's five dimension keys (0 if no row matches yet) and its count of unresolved keys."""
    lookup_inputs = deliveries.select(
        "novedad_id", STUDENT_COL, LEVEL_COL, "valor_semestre", *FACT_LOOKUPS
    ).distinct()
    parsed_columns = {
        **build_label_columns(FACT_LOOKUPS),
        "valor_semestre": parse_valid_tuition(),
        PERSON_ID_COLUMN: F.col(STUDENT_COL).cast("string"),
    }
    cleaned = fill_sentinels(
        lookup_inputs.withColumns(parsed_columns), [LEVEL_COL, "valor_semestre"]
    )

    current_students = (
        warehouse[DIM_STUDENT]
        .filter("activo")
        .groupBy(PERSON_ID_COLUMN)
        .agg(F.max("id_alumno").alias("id_alumno"))
    )
    semesters = warehouse[DIM_SEMESTER].groupBy(
        LEVEL_COL, F.expr("double(valor) AS valor_semestre")
    )
    semesters = semesters.agg(F.min("id_semestre").alias("id_semestre"))
    keyed = skew_aware_left_join(cleaned, current_students, PERSON_ID_COLUMN).join(
        broadcast_if_small(semesters), [LEVEL_COL, "valor_semestre"], "left"
    )
    keyed = with_lookup_keys(
        keyed, deduplicate_labels(warehouse.catalog()), FACT_LOOKUPS, unresolved=None
    )

    unresolved_count_expr = " + ".join(f"int({key} IS NULL)" for key in _DELIVERY_KEYS)
    return keyed.selectExpr(
        "novedad_id", *_DELIVERY_KEYS, f"{unresolved_count_expr} AS unresolved"
    ).fillna(UNRESOLVED_KEY)
