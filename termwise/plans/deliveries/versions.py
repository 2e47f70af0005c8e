"""Merge delivered profile changes into the student dimension as new versions (SCD Type 2)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.dates import date_to_key
from termwise.functions.parsing import repair_phone
from termwise.functions.text import normalize_address, normalize_text
from termwise.model import PERSON_ID_COLUMN, STUDENT_LOOKUPS, DIM_STUDENT, TABLES
from termwise.operators.dedup import first_per_group
from termwise.operators.joins import broadcast_if_few_keys, semi_join_batch
from termwise.operators.numbering import with_row_numbers
from termwise.plans.cleaning.standardize import filter_identified, parse_valid_age
from termwise.plans.deliveries.keys import build_label_columns, deduplicate_labels
from termwise.plans.modeling.dimensions import audit_dates, with_lookup_keys
from termwise.records import STUDENT_COL, UNKNOWN_TEXT
from termwise.warehouse import Warehouse

# Only a change in one of these columns creates a new version.
TRACKED_KEYS = ("id_ciudad", "id_ocupacion", "id_financiamiento")


def merge_versions(
    warehouse: Warehouse, deliveries: DataFrame, run_date: date
) -> DataFrame:
    """Return the student dimension after applying each student's latest delivery, with an ``action`` per row.

    A student with no current version, or with a change in a tracked column, gets a new version and
    their other active versions are closed. Existing surrogate keys never change. Delivered values
    that are unknown or do not fit the dimension are carried forward from the current version.
    """
    students = warehouse[DIM_STUDENT]
    columns = TABLES[DIM_STUDENT].columns
    new_versions = with_row_numbers(
        _find_changed_profiles(warehouse, deliveries), [STUDENT_COL], "rank"
    )

    new_key = students.selectExpr("coalesce(max(id_alumno), 0)").scalar() + F.col(
        "rank"
    )
    inserted = new_versions.withColumns(
        {"id_alumno": new_key, "activo": F.lit(True), **audit_dates(run_date)}
    )
    close_condition = "activo AND superseded IS NOT NULL"
    superseded = broadcast_if_few_keys(
        new_versions.selectExpr(PERSON_ID_COLUMN, "true AS superseded")
    )
    existing = students.join(superseded, PERSON_ID_COLUMN, "left").withColumns(
        {
            "action": F.expr(f"if({close_condition}, 'closed', 'unchanged')"),
            "id_fecha_actualizacion": F.expr(
                f"if({close_condition}, {date_to_key(run_date)}, id_fecha_actualizacion)"
            ),
            "activo": F.expr("activo AND superseded IS NULL"),
        }
    )
    return existing.selectExpr(*columns, "action").union(
        inserted.selectExpr(*columns, "'inserted'")
    )


def _find_changed_profiles(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Return the delivered profiles that require a new version, filling nulls from the current version."""
    person_ids = deliveries.selectExpr(f"string({STUDENT_COL}) AS {PERSON_ID_COLUMN}")
    active_versions = semi_join_batch(
        warehouse[DIM_STUDENT].filter("activo"), person_ids, [PERSON_ID_COLUMN]
    )
    current_versions = first_per_group(
        active_versions, [PERSON_ID_COLUMN], [F.desc("id_alumno")]
    ).selectExpr(PERSON_ID_COLUMN, "struct(*) AS current")

    profiles = _get_latest_profiles(warehouse, deliveries)
    attribute_cols = [
        name for name in profiles.columns if name not in (STUDENT_COL, PERSON_ID_COLUMN)
    ]
    unchanged_condition = " AND ".join(
        f"{key} <=> current.{key}" for key in TRACKED_KEYS
    )
    return (
        profiles.join(current_versions, PERSON_ID_COLUMN, "left")
        .withColumns(
            {
                name: F.expr(f"coalesce({name}, current.{name})")
                for name in attribute_cols
            }
        )
        .filter(f"current IS NULL OR NOT ({unchanged_condition})")
        .select(
            STUDENT_COL,
            PERSON_ID_COLUMN,
            *attribute_cols,
            "current.id_fecha_nacimiento",
        )
    )


def _get_latest_profiles(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Map each student's latest delivery to the dimension's columns, with null for missing or invalid values."""
    latest = first_per_group(
        filter_identified(deliveries), [STUDENT_COL], [F.desc("novedad_id")]
    )
    known_labels = deduplicate_labels(warehouse.catalog()).filter(
        f"etiqueta != '{UNKNOWN_TEXT}' AND NOT (catalogo = 'estrato' AND etiqueta = '-1')"
    )
    cleaned = latest.withColumns(
        {**build_label_columns(STUDENT_LOOKUPS), "telefono": repair_phone("telefono")}
    )
    keyed = with_lookup_keys(cleaned, known_labels, STUDENT_LOOKUPS, unresolved=None)
    text_columns = {
        "tipo_identificacion": normalize_text("tipo_identificacion"),
        "nombre": normalize_text("nombre_alumno"),
        "telefono": normalize_text("telefono"),
        "direccion": normalize_address("direccion"),
    }
    max_lengths = {field.name: field.limit for field in TABLES[DIM_STUDENT].fields}
    return keyed.withColumns(
        {**text_columns, "edad": parse_valid_age().cast("int")}
    ).selectExpr(
        STUDENT_COL,
        f"string({STUDENT_COL}) AS {PERSON_ID_COLUMN}",
        "edad",
        *(
            f"if(length({name}) BETWEEN 1 AND {max_lengths[name]}, {name}, NULL) AS {name}"
            for name in text_columns
        ),
        *(f"id_{name}" for name in STUDENT_LOOKUPS),
    )
