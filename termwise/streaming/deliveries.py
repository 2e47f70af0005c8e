"""Streaming jobs over deduplicated deliveries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.dates import to_utc_date
from termwise.functions.parsing import count_non_null, parse_date
from termwise.functions.text import clean_label
from termwise.operators.dedup import deduplicate_stream
from termwise.operators.frames import cached
from termwise.plans.cleaning.standardize import (
    has_dropout_date,
    parse_valid_age,
    parse_valid_tuition,
)
from termwise.records import (
    ENROLLMENT_KEY,
    LEVEL_COL,
    RAW_FIELDS,
    STRING_FIELDS,
    STUDENT_COL,
)
from termwise.sources.keyed_table import KeyedTable
from termwise.streaming.job import StreamJob

LATENESS_THRESHOLD = timedelta(hours=168)


def validate(deliveries: DataFrame, folder: str) -> StreamJob:
    """Append valid deliveries to ``accepted`` and invalid ones, with a rejection reason, to ``quarantine``.

    Invalid ages, invalid tuition values and late arrivals are flagged but not rejected.
    """
    validation_status = (
        F.when(F.isnull(STUDENT_COL), "no_student")
        .when(F.isnull(LEVEL_COL), "no_level")
        .when(
            F.isnotnull("fecha_desercion") & parse_date("fecha_desercion").isNull(),
            "bad_dropout_date",
        )
        .otherwise("accepted")
    )
    validated_df = _deduplicate_deliveries(deliveries).withColumns(
        {
            "verdict": validation_status,
            "bad_age": F.isnotnull("edad") & parse_valid_age().isNull(),
            "bad_tuition": F.isnotnull("valor_semestre")
            & parse_valid_tuition().isNull(),
            "late": _is_late(),
        }
    )
    accepted_table = KeyedTable(
        deliveries.sparkSession, f"{folder}/accepted", validated_df.schema
    )
    quarantine_table = KeyedTable(
        deliveries.sparkSession, f"{folder}/quarantine", validated_df.schema
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            accepted_table.write(batch_df.filter("verdict = 'accepted'"), batch_id)
            quarantine_table.write(batch_df.filter("verdict != 'accepted'"), batch_id)

    return StreamJob(
        validated_df,
        route_batch,
        lambda: accepted_table.read().unionByName(quarantine_table.read()),
        folder,
    )


def best_records(deliveries: DataFrame, folder: str) -> StreamJob:
    """Keep each enrollment's most complete delivery without merging fields. Ties go to the lowest ``novedad_id``."""
    scored_df = _deduplicate_deliveries(
        deliveries.dropna(subset=ENROLLMENT_KEY)
    ).withColumn("score", count_non_null(RAW_FIELDS))
    best_record = F.min_by(
        F.struct("novedad_id", "score", *STRING_FIELDS),
        F.expr("struct(-score, novedad_id)"),
    )
    best_df = scored_df.groupBy(*ENROLLMENT_KEY).agg(
        best_record.alias("best"), F.count("*").alias("deliveries")
    )
    return StreamJob.keeping(
        best_df.select(*ENROLLMENT_KEY, "best.*", "deliveries"), ENROLLMENT_KEY, folder
    )


def daily_dropouts(deliveries: DataFrame, folder: str) -> StreamJob:
    """Count on-time deliveries, late deliveries and on-time dropout notices per UTC entry date and program."""
    entries_df = deliveries.filter("registrado IS NOT NULL").select(
        "novedad_id",
        to_utc_date("registrado").alias("entry_day"),
        clean_label("carrera").alias("carrera"),
        _is_late().alias("is_late"),
        has_dropout_date().alias("dropped"),
    )
    group_keys = ("entry_day", "carrera")
    counts_df = (
        _deduplicate_deliveries(entries_df)
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(NOT is_late) AS on_time"),
            F.expr("count_if(is_late) AS late"),
            F.expr("count_if(dropped AND NOT is_late) AS dropout_notices"),
        )
    )
    return StreamJob.keeping(counts_df, group_keys, folder)


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deduplicate_stream(deliveries, "novedad_id")


def _is_late() -> Column:
    # Use epoch microseconds: direct timestamp subtraction is affected by DST in the session time zone.
    delay_micros = F.unix_micros("recibido") - F.unix_micros("registrado")
    return F.coalesce(
        delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1), F.lit(False)
    )
