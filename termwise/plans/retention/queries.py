"""Retention queries over the warehouse in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from termwise.plans.retention import factors, outlook, over_time, paths
from termwise.warehouse import Warehouse


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each entry cohort by term."""
    return over_time.compute_retention_by_cohort(Warehouse.read(spark, data_dir))


def dropout_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each program's dropout rate per term, with prior-year and two-year rolling rates."""
    return over_time.compute_dropout_rate_by_term(Warehouse.read(spark, data_dir))


def dropout_week_of_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropouts by reason and week of term."""
    return over_time.count_dropouts_by_week(Warehouse.read(spark, data_dir))


def active_students_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active students per program and day."""
    return over_time.count_active_students_by_day(Warehouse.read(spark, data_dir))


def silent_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who stopped enrolling without a recorded dropout or graduation."""
    return over_time.find_inactive_students(Warehouse.read(spark, data_dir))


def student_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each student's enrollment history."""
    return paths.summarize_trajectories(Warehouse.read(spark, data_dir))


def profile_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropout rates with and without a change in funding, occupation or stratum."""
    return paths.compute_change_effects(Warehouse.read(spark, data_dir))


def program_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between programs and how many were preceded or followed by a dropout."""
    return paths.compute_transfer_flows(Warehouse.read(spark, data_dir))


def reentry_after_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropout with any re-enrollment, the days until it, and the subsequent tuition."""
    return paths.find_reenrollments(Warehouse.read(spark, data_dir))


def grade_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollments whose grade fell sharply or is in the bottom decile of the class."""
    return paths.find_grade_warnings(Warehouse.read(spark, data_dir))


def dropout_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of completing each level without dropping out, per program."""
    return outlook.compute_survival_curve(Warehouse.read(spark, data_dir))


def eventual_dropout_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probabilities of eventual dropout and graduation from each program and level."""
    return outlook.compute_outcome_probabilities(Warehouse.read(spark, data_dir))


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dropout rate of each segment defined by up to three attributes."""
    return factors.compute_segment_risks(Warehouse.read(spark, data_dir))


def dropout_factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between each reported attribute and dropout."""
    return factors.compute_dropout_associations(Warehouse.read(spark, data_dir))


def adjusted_dropout_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each program's ratio of observed to expected dropouts, adjusted for student mix."""
    return factors.compute_adjusted_ratios(Warehouse.read(spark, data_dir))


def time_to_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graduation rate and mean time to degree per program and entry year."""
    return outlook.compute_completion_by_cohort(Warehouse.read(spark, data_dir))


def dropout_rate_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year-over-year change in the dropout rate into enrollment mix and rate effects."""
    return factors.decompose_rate_changes(Warehouse.read(spark, data_dir))
