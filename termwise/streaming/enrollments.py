"""Streaming jobs over the latest delivery per enrollment, where a correction retracts the previous record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.measures import percent, target_status
from termwise.functions.parsing import parse_flag
from termwise.functions.text import clean_label
from termwise.model import DEBT_COLUMN
from termwise.operators.frames import union_all
from termwise.plans.cleaning.standardize import has_dropout_date, parse_valid_tuition
from termwise.plans.modeling.money import with_debt_balance
from termwise.plans.reporting.dashboard import KpiTargets
from termwise.records import ENROLLMENT_KEY, LEVEL_COL, STUDENT_COL
from termwise.sources.keyed_table import KeyedTable
from termwise.streaming.job import StreamJob

_RATE_SCHEMA = "carrera string, semestre int, estudiantes bigint, desertores bigint, tasa_desercion double, status string"
_BALANCE_SCHEMA = "identificacion bigint, terms bigint, last_level int, debt double, peak_debt double, unpaid_terms bigint"


def dropout_rates(
    deliveries: DataFrame, folder: str, targets: KpiTargets = KpiTargets()
) -> StreamJob:
    """Update the dropout rate and target status per program and level after each micro-batch.

    Rates are updated incrementally: a batch adds its enrollments and subtracts the rows they replace.
    """
    latest_df = _get_latest_per_enrollment(
        deliveries, carrera=clean_label("carrera"), dropped=has_dropout_date()
    )
    enrollments_table = KeyedTable(
        deliveries.sparkSession,
        f"{folder}/enrollments",
        latest_df.schema,
        ENROLLMENT_KEY,
    )
    rates_table = KeyedTable(deliveries.sparkSession, f"{folder}/rates", _RATE_SCHEMA)

    def to_signed_counts(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(
            "carrera",
            LEVEL_COL,
            f"{sign}L AS estudiantes",
            f"if(dropped, {sign}L, 0L) AS desertores",
        )

    def update_rates(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = enrollments_table.write(batch_df, batch_id)
        replaced_df = enrollments_table.rows_for(upserted_df, before=batch_id).join(
            upserted_df, list(ENROLLMENT_KEY), "left_semi"
        )
        rates_df = (
            union_all(
                [
                    rates_table.read(before=batch_id),
                    to_signed_counts(upserted_df, 1),
                    to_signed_counts(replaced_df, -1),
                ]
            )
            .groupBy("carrera", LEVEL_COL)
            .agg(
                F.sum("estudiantes").alias("estudiantes"),
                F.sum("desertores").alias("desertores"),
            )
            .filter("estudiantes > 0")
            .withColumn("tasa_desercion", percent("desertores", "estudiantes"))
            .withColumn(
                "status", target_status(F.col("tasa_desercion") <= targets.dropout_rate)
            )
        )
        rates_table.overwrite(rates_df, batch_id)

    return StreamJob(latest_df, update_rates, rates_table.read, folder)


def student_debts(deliveries: DataFrame, folder: str) -> StreamJob:
    """Upsert the balances of the students affected by each micro-batch.

    A late-arriving term changes every later balance, so each affected student's history is recomputed.
    """
    latest_df = _get_latest_per_enrollment(
        deliveries,
        in_arrears=parse_flag("mora"),
        valor_semestre=F.coalesce(parse_valid_tuition(), F.lit(0.0)),
    )
    terms_table = KeyedTable(
        deliveries.sparkSession, f"{folder}/terms", latest_df.schema, ENROLLMENT_KEY
    )
    balances_table = KeyedTable(
        deliveries.sparkSession, f"{folder}/balances", _BALANCE_SCHEMA, [STUDENT_COL]
    )

    def upsert_balances(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = terms_table.write(batch_df, batch_id)
        affected_terms_df = terms_table.rows_for(upserted_df)
        balances_df = (
            with_debt_balance(affected_terms_df, [STUDENT_COL], [LEVEL_COL])
            .groupBy(STUDENT_COL)
            .agg(
                F.count("*").alias("terms"),
                F.max(LEVEL_COL).alias("last_level"),
                F.max_by(DEBT_COLUMN, LEVEL_COL).alias("debt"),
                F.max(DEBT_COLUMN).alias("peak_debt"),
                F.max_by("unpaid_terms", LEVEL_COL).alias("unpaid_terms"),
            )
        )
        balances_table.write(balances_df, batch_id)

    return StreamJob(latest_df, upsert_balances, balances_table.read, folder)


def _get_latest_per_enrollment(deliveries: DataFrame, **columns: Column) -> DataFrame:
    """Return ``columns`` from each enrollment's latest delivery by ``registrado``, treating nulls as oldest."""
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    records_df = deliveries.dropna(subset=ENROLLMENT_KEY).withColumn("record", record)
    latest_df = records_df.groupBy(*ENROLLMENT_KEY).agg(
        F.expr("max_by(record, struct(registrado, novedad_id)) AS record")
    )
    return latest_df.select(*ENROLLMENT_KEY, "record.*")
