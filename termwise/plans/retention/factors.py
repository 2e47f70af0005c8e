"""Analyses of the risk factors associated with dropout."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.dates import term_code
from termwise.functions.measures import percent
from termwise.model import PERSON_ID_COLUMN, STUDENT_LOOKUPS
from termwise.operators.distinct import count_entities
from termwise.operators.frames import label_rows, unpivot_columns, union_all
from termwise.plans.reporting.dashboard import KpiTargets
from termwise.plans.reporting.reports import flatten
from termwise.records import LEVEL_COL
from termwise.sources.storage import materialize
from termwise.warehouse import DROPPED_COL, HALF_YEAR_COL, Warehouse, with_dropout_flag

SEGMENT_ATTRIBUTES = (
    "genero",
    "estrato",
    "ocupacion",
    "financiamiento",
    "jornada",
    "carrera",
)
REPORTED_ATTRIBUTES = (*STUDENT_LOOKUPS, "jornada", "carrera", "nivel_semestre")


def compute_segment_risks(
    warehouse: Warehouse,
    attributes: Sequence[str] = SEGMENT_ATTRIBUTES,
    max_attributes: int = 3,
    min_students: int = 30,
    targets: KpiTargets = KpiTargets(),
) -> DataFrame:
    """Compute the dropout rate of every segment defined by up to ``max_attributes`` attributes.

    Segments with fewer than ``min_students`` students are excluded. ``lift`` is the segment's rate
    divided by the overall rate.
    """
    grouping_sets = [
        subset
        for size in range(max_attributes + 1)
        for subset in combinations(attributes, size)
    ]
    counts = count_entities(
        with_dropout_flag(flatten(warehouse)),
        PERSON_ID_COLUMN,
        DROPPED_COL,
        grouping_sets,
    )
    rates = materialize(
        counts.withColumn("tasa_riesgo", percent("flagged", "entities")),
        "segment-rates",
    )
    overall_rate = rates.filter("grouping = 0").select("tasa_riesgo").scalar()
    return rates.filter(f"grouping > 0 AND entities >= {min_students}").select(
        *attributes,
        F.col("entities").alias("estudiantes"),
        F.col("flagged").alias("desertores"),
        "tasa_riesgo",
        F.try_divide("tasa_riesgo", overall_rate).alias("lift"),
        (F.col("tasa_riesgo") > targets.risk).alias("alert"),
    )


def compute_dropout_associations(
    warehouse: Warehouse, attributes: Sequence[str] = REPORTED_ATTRIBUTES
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between each attribute and dropout, over enrollments."""
    enrollments = with_dropout_flag(flatten(warehouse))
    attribute_values = unpivot_columns(
        {name: F.col(name).cast("string") for name in attributes}, "attribute", "value"
    )
    attribute_window = Window.partitionBy("attribute")
    category_counts = (
        enrollments.select(attribute_values, DROPPED_COL)
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("size"), F.count_if(DROPPED_COL).alias("dropouts"))
        .withColumn(
            "rate",
            F.sum("dropouts").over(attribute_window)
            / F.sum("size").over(attribute_window),
        )
    )
    # With a binary outcome, a category's two contingency table cells have the same absolute deviation,
    # so their chi-square terms sum to this expression.
    chi_square_term = (
        "try_divide(pow(dropouts - size * rate, 2), size * rate * (1 - rate))"
    )
    statistics = (
        union_all(
            [
                category_counts,
                label_rows(enrollments.sparkSession, "attribute", attributes),
            ]
        )
        .groupBy("attribute")
        .agg(
            F.expr("coalesce(sum(size), 0) AS observations"),
            F.expr("count(size) AS categories"),
            F.expr(f"if(count(size) > 1, sum({chi_square_term}), NULL) AS chi_square"),
        )
    )
    return statistics.withColumn(
        "cramers_v", F.sqrt(F.try_divide("chi_square", "observations"))
    )


def compute_adjusted_ratios(
    warehouse: Warehouse,
    covariates: Sequence[str] = ("nivel_semestre", "estrato", "jornada", "ocupacion"),
) -> DataFrame:
    """Compute each program's ratio of observed to expected dropouts, adjusted for ``covariates``.

    Raw rates penalize programs with many first-level or working students. A ``ratio`` above 1 is an
    excess that the covariates do not explain, and a ``z_score`` above about 3 is unlikely to be due to chance.
    """
    covariate_window = Window.partitionBy(*covariates)
    program_stats = (
        with_dropout_flag(flatten(warehouse))
        .groupBy("carrera", *covariates)
        .agg(F.count("*").alias("size"), F.count_if(DROPPED_COL).alias("dropouts"))
        .withColumn(
            "rate",
            F.sum("dropouts").over(covariate_window)
            / F.sum("size").over(covariate_window),
        )
        .groupBy("carrera")
        .agg(
            F.expr("sum(size) AS enrollments"),
            F.expr("sum(dropouts) AS dropouts"),
            F.expr("sum(size * rate) AS expected"),
            F.expr("sum(size * rate * (1 - rate)) AS variance"),
        )
    )
    metric_cols = {
        "ratio": F.expr("try_divide(dropouts, expected)"),
        "z_score": F.expr("try_divide(dropouts - expected, sqrt(variance))"),
    }
    return program_stats.withColumns(metric_cols).drop("variance")


def decompose_rate_changes(
    warehouse: Warehouse, attributes: Sequence[str] = (LEVEL_COL, "carrera", "jornada")
) -> DataFrame:
    """Decompose each term's year-over-year change in dropout rate into mix and rate effects per attribute.

    ``mix_effect`` comes from enrollments shifting between the attribute's values, such as a larger
    first-level intake, and ``rate_effect`` from dropout changing within them. Both are in percentage
    points and add up to the change (Kitagawa, "Components of a difference between two rates", 1955).
    """
    attribute_values = unpivot_columns(
        {name: F.col(name).cast("string") for name in attributes}, "attribute", "value"
    )
    share = F.col("size") / F.sum("size").over(
        Window.partitionBy("attribute", HALF_YEAR_COL)
    )
    category_stats = (
        warehouse.facts(HALF_YEAR_COL, optional=attributes)
        .select(HALF_YEAR_COL, attribute_values, DROPPED_COL)
        .groupBy(HALF_YEAR_COL, "attribute", "value")
        .agg(F.count("*").alias("size"), F.count_if(DROPPED_COL).alias("dropouts"))
        .withColumn(
            "cell",
            F.struct(share.alias("share"), percent("dropouts", "size").alias("rate")),
        )
    )
    periods_expr = f"stack(2, {HALF_YEAR_COL}, cell, NULL, {HALF_YEAR_COL} + 2, NULL, cell) AS (half, now, before)"
    # A value that occurs in only one of the two years is assumed to have the same rate in the other.
    year_pairs = (
        category_stats.selectExpr("attribute", "value", periods_expr)
        .groupBy("half", "attribute", "value")
        .agg(
            F.expr("coalesce(max(now.share), 0) AS share"),
            F.expr("coalesce(max(before.share), 0) AS old_share"),
            F.expr("coalesce(max(now.rate), max(before.rate)) AS rate"),
            F.expr("coalesce(max(before.rate), max(now.rate)) AS old_rate"),
        )
    )
    changes = year_pairs.groupBy(term_code("half").alias("term"), "attribute").agg(
        F.expr("sum(share * rate) AS rate"),
        F.expr("sum(old_share * old_rate) AS rate_year_before"),
        F.expr("sum((share - old_share) * (rate + old_rate) / 2) AS mix_effect"),
        F.expr("sum((rate - old_rate) * (share + old_share) / 2) AS rate_effect"),
        F.expr("sum(share) > 0 AND sum(old_share) > 0 AS comparable"),
    )
    return changes.filter("comparable").drop("comparable")
