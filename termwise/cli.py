"""The command line: ``python -m termwise <command>``, or ``spark-submit termwise/__main__.py <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from termwise.plans.loading.append import append_load
from termwise.plans.loading.bulk import load_model_files
from termwise.plans.loading.etl import INGESTERS, STAGES, StageFailed, WarehouseBuild
from termwise.plans.loading.ingest import (
    ingest_extracts,
    ingest_named_extracts,
    convert_workbooks_to_csv,
)
from termwise.plans.loading.store import WarehouseStore
from termwise.plans.modeling.star import export_star
from termwise.plans.reporting import dashboard, documents
from termwise.plans.reporting.adhoc import run_sql
from termwise.plans.reporting.filters import Filter
from termwise.plans.reporting.reports import REPORTS, build_business_report
from termwise.registry import discover_queries
from termwise.session import build_session
from termwise.sources.datasets import read_pending_load
from termwise.sources.extracts import read_standardized
from termwise.warehouse import Warehouse

log = logging.getLogger("termwise")

Arguments = argparse.Namespace


class LoadRefused(RuntimeError):
    """Model files broke a constraint, so nothing was loaded."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 on success, 1 on bad input or a failed stage."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = arguments.command(build_session(), arguments)
        if result is not None and arguments.save:
            result.write.parquet(arguments.save)
        elif result is not None:
            result.show(arguments.rows, truncate=False)
    except (
        FileExistsError,
        FileNotFoundError,
        ValueError,
        AnalysisException,
        StageFailed,
        LoadRefused,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build(spark: SparkSession, arguments: Arguments) -> None:
    """Convert, standardize, model, check and load a folder of files into OUTPUT/warehouse."""
    build = WarehouseBuild(
        spark,
        arguments.source,
        arguments.output,
        arguments.run_date or date.today(),
        arguments.format,
        arguments.numbered,
        arguments.database,
        arguments.buckets,
        allow_empty=arguments.allow_empty,
    )
    build.run(arguments.resume, arguments.stop_after)


def _convert(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Convert a folder of workbooks to CSV, and list the unreadable ones."""
    return convert_workbooks_to_csv(
        spark, arguments.source, arguments.output, arguments.numbered
    ).quarantined


def _ingest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Store a folder of CSV extracts as a raw table, and list the malformed records."""
    inputs = spark, arguments.source, arguments.output, arguments.numbered
    if arguments.by_position:
        return ingest_extracts(*inputs).quarantined
    return ingest_named_extracts(*inputs, arguments.keep_extra).quarantined


def _model(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Model standardized CSV, and write the twelve tables as CSV."""
    standardized = read_standardized(spark, arguments.source)
    return export_star(
        standardized,
        arguments.output,
        arguments.run_date or date.today(),
        arguments.customary_names,
    )


def _load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Recreate the warehouse and load a folder of model CSV files, all or nothing."""
    report = load_model_files(
        WarehouseStore(spark, arguments.warehouse, arguments.database), arguments.source
    )
    if bad := dict(report.filter("bad_rows > 0").select("tabla", "bad_rows").collect()):
        raise LoadRefused(f"Rows that break constraints: {bad}")
    return report


def _append(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Append the pending lines in SOURCE to the warehouse, once per load name."""
    store = WarehouseStore(spark, arguments.warehouse, arguments.database)
    outcomes = append_load(
        store, read_pending_load(spark, arguments.source), arguments.name
    )
    return outcomes.groupBy("tabla", "outcome").count().orderBy("tabla", "outcome")


def _report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Show one of the ten business reports."""
    return build_business_report(
        Warehouse.read(spark, arguments.warehouse), arguments.name
    )


def _dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Print a dashboard page's JSON document for one filter."""
    warehouse = Warehouse.read(spark, arguments.warehouse)
    only = Filter(arguments.carrera, arguments.semestre)
    if arguments.page == "summary":
        document = documents.build_summary_documents(dashboard.summary(warehouse, only))
    elif arguments.page == "kpis":
        document = documents.build_kpi_documents(dashboard.kpis(warehouse, only))
    else:
        document = dashboard.scorecard(dashboard.kpis(warehouse, only))
    print(documents.to_json_string(document))


def _sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run SQL over the twelve warehouse tables."""
    return run_sql(
        Warehouse.read(spark, arguments.warehouse),
        arguments.statement,
        dict(arguments.parameter),
    )


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a named query on a data folder."""
    query = discover_queries()[arguments.name]
    options = {
        name: value
        for name in ("output", "run_date")
        if (value := getattr(arguments, name))
    }
    if unused := options.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{arguments.name} takes no {' or '.join(sorted(unused))}")
    return query(spark, arguments.data_dir, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termwise", description="Enrollment and dropout analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *positionals: str, **options
    ) -> argparse.ArgumentParser:
        purpose = action.__doc__
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=purpose, description=purpose, **options
        )
        added.set_defaults(command=action)
        for name in positionals:
            added.add_argument(name)
        added.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        added.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to show"
        )
        return added

    build, convert, ingest, model = (
        command(job, "source", "output") for job in (_build, _convert, _ingest, _model)
    )
    model.add_argument(
        "--customary-names",
        action="store_true",
        help="head labels nombre, tipo and so on",
    )
    layout = ingest.add_mutually_exclusive_group()
    layout.add_argument(
        "--by-position", action="store_true", help="ignore the names in the header"
    )
    layout.add_argument(
        "--keep-extra",
        action="store_true",
        help="keep other columns as extra_<heading>",
    )
    build.add_argument("--format", choices=list(INGESTERS), default="xlsx")
    build.add_argument(
        "--allow-empty",
        action="store_true",
        help="replace the warehouse even if nothing is loadable",
    )
    build.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an earlier run finished",
    )
    build.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    build.add_argument(
        "--buckets",
        type=int,
        help="store students and facts in this many buckets of id_alumno",
    )
    for reader in (build, convert, ingest):
        reader.add_argument(
            "--numbered",
            action="store_true",
            help="each file's name starts with its id",
        )

    load = command(_load, "source", "warehouse")
    append = command(_append, "source", "warehouse", "name")
    for writer in (build, load, append):
        writer.add_argument(
            "--database", help="the catalog database in which to register the tables"
        )

    command(_report, "warehouse").add_argument("name", choices=list(REPORTS))
    page = command(_dashboard, "warehouse")
    page.add_argument("page", choices=("summary", "kpis", "scorecard"))
    page.add_argument("--carrera", help="a program label; all programs if absent")
    page.add_argument("--semestre", help="a level; all levels if absent")
    command(_sql, "warehouse", "statement").add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    queries = discover_queries()
    listing = "\n".join(
        f"  {name}: {function.__doc__.splitlines()[0]}"
        for name, function in sorted(queries.items())
    )
    query = command(
        _query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="where a query that writes keeps its files; scratch if absent"
    )
    for dated in (build, model, query):
        dated.add_argument(
            "--run-date", type=date.fromisoformat, help="the date for the audit columns"
        )
    return parser
