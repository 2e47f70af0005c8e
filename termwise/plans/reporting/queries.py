"""Reporting queries over the warehouse in a data directory.

Queries that publish results write to a scratch path unless ``output`` is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.plans.reporting import adhoc, dashboard, documents, filters, reports
from termwise.plans.reporting.dashboard import KpiTargets
from termwise.sources.storage import materialize, new_scratch_path
from termwise.warehouse import Warehouse


def master_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the snowflake schema to one row per enrollment."""
    return reports.flatten(Warehouse.read(spark, data_dir))


def publish_business_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ten dropout reports together."""
    return reports.publish_reports(
        Warehouse.read(spark, data_dir), output or new_scratch_path(spark, "reports")
    )


def top_programs_by_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten programs with the highest projected loss from dropout."""
    return reports.get_top_programs_by_loss(Warehouse.read(spark, data_dir))


def group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of dropouts by gender and by shift, and of enrollments by reason."""
    return reports.shares(Warehouse.read(spark, data_dir))


def summary_by_reason_class(
    spark: SparkSession, data_dir: str, pattern: str = "%mixt%"
) -> DataFrame:
    """Summarize enrollments by whether their reason matches ``pattern``."""
    return reports.summarize_reason_classes(Warehouse.read(spark, data_dir), pattern)


def dashboard_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the summary document for each dashboard filter."""
    summary = materialize(dashboard.summary(Warehouse.read(spark, data_dir)), "summary")
    documents.write_documents(
        documents.build_summary_documents(summary),
        output or new_scratch_path(spark, "summary-json"),
    )
    return summary.withColumn("tipos", F.to_json("tipos"))


def dashboard_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the KPI document for each dashboard filter."""
    kpis = materialize(dashboard.kpis(Warehouse.read(spark, data_dir)), "kpis")
    documents.write_documents(
        documents.build_kpi_documents(kpis),
        output or new_scratch_path(spark, "kpis-json"),
    )
    return kpis.drop("impact")


def kpi_scorecard(
    spark: SparkSession, data_dir: str, targets: KpiTargets = KpiTargets()
) -> DataFrame:
    """Evaluate the KPIs for each dashboard filter against the three strategic targets."""
    return dashboard.scorecard(dashboard.kpis(Warehouse.read(spark, data_dir)), targets)


def enrollments_by_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the number of enrollments per semester start date."""
    daily_counts = materialize(
        dashboard.count_daily_enrollments(Warehouse.read(spark, data_dir)), "days"
    )
    documents.write_documents(
        documents.build_daily_document(daily_counts),
        output or new_scratch_path(spark, "days-json"),
    )
    return daily_counts.select("fecha", "cantidad")


def filter_options(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the options for the dashboard's program and level menus."""
    options = filters.get_menu_options(Warehouse.read(spark, data_dir))
    documents.write_documents(
        documents.build_menu_document(options),
        output or new_scratch_path(spark, "menus-json"),
    )
    return options


def warehouse_sql_query(
    spark: SparkSession,
    data_dir: str,
    carrera: str | None = "",
    semestre: int | str | None = 1,
) -> DataFrame:
    """Query dropout risk by stratum using parameterized SQL. Defaults to first-level students."""
    parameters = {"carrera": carrera, "semestre": semestre}
    return adhoc.run_sql(
        Warehouse.read(spark, data_dir), adhoc.RISK_BY_STRATUM_SQL, parameters
    )
