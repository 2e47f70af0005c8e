"""Entity resolution: group raw records by person, regardless of their ID number.

Two records are linked if they match on at least two of name, phone and birth date, and each connected
component is one person. To avoid pairwise comparison, records with identical match fields collapse
into one node, and nodes that share a match key (a pair of fields) are linked to the lowest node ID
with that key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.parsing import drop_float_suffix, parse_non_sentinel_date
from termwise.functions.text import normalize_text
from termwise.operators.components import connected_components
from termwise.operators.joins import join_null_safe, semi_join_batch
from termwise.operators.skew import skew_aware_left_join
from termwise.plans.cleaning.standardize import standardize, unidentified
from termwise.plans.modeling.money import compute_program_kpis
from termwise.plans.profiling.conflicts import find_shared_id_numbers
from termwise.records import ROW_COL, STUDENT_COL, UNKNOWN_TEXT
from termwise.sources.storage import materialize

_MATCH_FIELDS = ("name", "phone", "birth")
_IS_LINKABLE = (
    " + ".join(f"int({field} IS NOT NULL)" for field in _MATCH_FIELDS) + " >= 2"
)


def resolve_identities(raw_df: DataFrame) -> DataFrame:
    """Map each record to its person's ID (lowest ``fila``), record count and count of distinct ID numbers."""
    records = materialize(_extract_match_fields(raw_df), "clues")
    linkable = records.filter(_IS_LINKABLE)
    nodes = materialize(
        linkable.groupBy(*_MATCH_FIELDS).agg(F.min(ROW_COL).alias("node")), "nodes"
    )
    person_lookup = nodes.join(connected_components(_links(nodes)), "node", "left")
    person_lookup = person_lookup.selectExpr(
        *_MATCH_FIELDS, "coalesce(component, node) AS person"
    )
    resolved = materialize(
        join_null_safe(linkable, person_lookup, _MATCH_FIELDS).select(
            ROW_COL, STUDENT_COL, "person"
        ),
        "members",
    )

    person_stats = resolved.groupBy("person").agg(
        F.min(ROW_COL).alias("person_id"),
        F.count("*").alias("person_rows"),
        F.count_distinct(STUDENT_COL).alias("id_numbers"),
    )
    unlinkable = records.filter(f"NOT ({_IS_LINKABLE})").selectExpr(
        ROW_COL,
        f"{ROW_COL} AS person_id",
        "1L AS person_rows",
        f"bigint({STUDENT_COL} IS NOT NULL) AS id_numbers",
    )
    return (
        skew_aware_left_join(resolved.select(ROW_COL, "person"), person_stats, "person")
        .select(*unlinkable.columns)
        .unionByName(unlinkable)
    )


def compute_undocumented_kpis(raw_df: DataFrame, min_birth_dates: int = 5) -> DataFrame:
    """Compute program KPIs for people whose records all have a missing or placeholder ID number.

    Standardization merges everyone who shares a placeholder into one student, so the regular KPIs miss
    nearly all of these people. Identities are resolved over all records, and anyone with a record under
    a regular ID number is excluded. A placeholder is an ID number with at least ``min_birth_dates``
    distinct birth dates.
    """
    placeholder_ids = find_shared_id_numbers(raw_df).filter(
        F.col("birth_dates") >= min_birth_dates
    )
    undocumented = (
        semi_join_batch(raw_df, placeholder_ids, [STUDENT_COL])
        .unionByName(unidentified(raw_df))
        .drop(STUDENT_COL)
    )
    identities = resolve_identities(raw_df).selectExpr(
        ROW_COL, f"person_id AS {STUDENT_COL}", "person_rows"
    )
    records = materialize(undocumented.join(identities, ROW_COL), "undocumented")
    fully_undocumented = (
        records.groupBy(STUDENT_COL, "person_rows")
        .count()
        .filter("count = person_rows")
    )
    return compute_program_kpis(
        standardize(
            semi_join_batch(records, fully_undocumented, [STUDENT_COL]),
            identified_only=True,
        )
    )


def _extract_match_fields(raw_df: DataFrame) -> DataFrame:
    name = F.regexp_replace(
        normalize_text("nombre_alumno"), rf"\A{UNKNOWN_TEXT}\z|[^a-z0-9]+", ""
    )
    phone = F.regexp_replace(drop_float_suffix("telefono"), "[^0-9]+", "")
    return raw_df.select(
        ROW_COL,
        STUDENT_COL,
        F.nullif(name, F.lit("")).alias("name"),
        F.nullif(phone, F.lit("")).alias("phone"),
        parse_non_sentinel_date("fecha_nacimiento").alias("birth"),
    )


def _links(nodes: DataFrame) -> DataFrame:
    # Match fields never contain these separators, so equal keys imply a match on the same two fields.
    match_keys_sql = "array_compact(array(name || ':' || phone, name || '/' || birth, phone || '|' || birth))"
    node_keys = nodes.selectExpr("node AS a", f"explode({match_keys_sql}) AS pair")
    shared_keys = (
        node_keys.groupBy("pair")
        .agg(F.min("a").alias("b"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return node_keys.join(materialize(shared_keys, "shared-clues"), "pair").select(
        "a", "b"
    )
