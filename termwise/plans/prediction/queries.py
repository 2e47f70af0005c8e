"""Prediction queries over the warehouse in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termwise.plans.prediction.audit import RISK_BINS, evaluate_risk_predictions
from termwise.plans.prediction.dropout import (
    compute_dropout_odds_ratios,
    dropout_risks,
    compute_expected_losses,
    explain_risk_scores,
)
from termwise.plans.prediction.features import DEFAULT_CUTOFF
from termwise.plans.prediction.forecast import compute_enrollment_forecast
from termwise.plans.prediction.grades import expected_grades
from termwise.plans.prediction.segments import cluster_students
from termwise.warehouse import Warehouse


def predict_dropout(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each recent enrollment's predicted dropout risk at term start and its actual outcome."""
    return dropout_risks(Warehouse.read(spark, data_dir), cutoff)


def explain_dropout_risk(
    spark: SparkSession, data_dir: str, term: int | None = None
) -> DataFrame:
    """Return the three features that contribute most to each enrolled student's risk score."""
    return explain_risk_scores(Warehouse.read(spark, data_dir), term=term)


def dropout_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dropout odds ratios for grade, debt, level, stratum and age."""
    return compute_dropout_odds_ratios(Warehouse.read(spark, data_dir))


def predict_term_grade(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return continuing students' predicted and actual grades for recent terms."""
    return expected_grades(Warehouse.read(spark, data_dir), cutoff)


def segment_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into five segments by grades, debt and progress."""
    return cluster_students(Warehouse.read(spark, data_dir))


def forecast_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each program's enrollments for the next two terms, with a backtest on the last two."""
    return compute_enrollment_forecast(Warehouse.read(spark, data_dir))


def tuition_at_risk(
    spark: SparkSession, data_dir: str, term: int | None = None
) -> DataFrame:
    """Rank enrolled students by expected tuition loss from dropout."""
    return compute_expected_losses(Warehouse.read(spark, data_dir), term=term)


def audit_dropout_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    num_bins: int = RISK_BINS,
) -> DataFrame:
    """Evaluate predicted dropout risks against actual outcomes, per term and per student group."""
    warehouse = Warehouse.read(spark, data_dir)
    return evaluate_risk_predictions(
        warehouse, dropout_risks(warehouse, cutoff), steps=num_bins
    )
