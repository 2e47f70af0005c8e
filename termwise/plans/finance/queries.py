"""Financial analyses over the warehouse in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from termwise.plans.finance.debt import (
    compute_debt_by_term,
    compute_debt_spells,
    compute_roll_rates,
)
from termwise.plans.finance.loss import rank_students_by_loss, compute_tuition_growth
from termwise.warehouse import Warehouse


def arrears_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive terms in debt and its outcome."""
    return compute_debt_spells(Warehouse.read(spark, data_dir))


def outstanding_debt_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding debt per term and program."""
    return compute_debt_by_term(Warehouse.read(spark, data_dir))


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by projected loss, with the cumulative percentage of the total."""
    return rank_students_by_loss(Warehouse.read(spark, data_dir))


def debt_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance outcomes and cure rates by the number of terms in debt."""
    return compute_roll_rates(Warehouse.read(spark, data_dir))


def observed_tuition_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed tuition growth between levels with the rate assumed by the loss projection."""
    return compute_tuition_growth(Warehouse.read(spark, data_dir))
