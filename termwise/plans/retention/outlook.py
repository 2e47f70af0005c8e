"""Survival, completion and dropout probabilities by program and level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.measures import percent
from termwise.model import GRADUATED, PERSON_ID_COLUMN
from termwise.operators.joins import broadcast_if_small
from termwise.plans.modeling.money import LossAssumptions
from termwise.records import LEVEL_COL, UNKNOWN_TEXT
from termwise.sources.storage import materialize
from termwise.warehouse import (
    DROPPED_COL,
    HALF_YEAR_COL,
    Warehouse,
    student_history_window,
)

_STATE_COLUMNS = ("carrera", LEVEL_COL)

# Number of Markov chain iterations to run before materializing the result to truncate its lineage.
_STEPS_PER_PLAN = 6


def compute_survival_curve(warehouse: Warehouse) -> DataFrame:
    """Compute the Kaplan-Meier probability of surviving past each level, per entry program.

    A student is at risk from their first level to their first dropout, or else to their last
    level, where they are censored. This keeps late entrants and unfinished studies from biasing the curve.
    """
    students = (
        warehouse.histories()
        .groupBy(PERSON_ID_COLUMN)
        .agg(
            F.min_by("id_carrera", LEVEL_COL).alias("id_carrera"),
            F.min(LEVEL_COL).alias("entry"),
            F.expr(f"min(if({DROPPED_COL}, {LEVEL_COL}, NULL)) AS dropout"),
            F.max(LEVEL_COL).alias("last"),
        )
    )
    events_expr = "stack(2, entry, 'entered', coalesce(dropout, last), if(dropout IS NULL, 'censored', 'dropouts'))"
    event_counts = (
        warehouse.with_attributes(students, "carrera")
        .selectExpr("carrera", f"{events_expr} AS ({LEVEL_COL}, event)")
        .groupBy(*_STATE_COLUMNS)
        .agg(
            *(
                F.expr(f"count_if(event = '{event}') AS {event}")
                for event in ("entered", "dropouts", "censored")
            )
        )
        .withColumn("ended", F.expr("dropouts + censored"))
    )
    program_window = Window.partitionBy("carrera").orderBy(LEVEL_COL)
    at_risk = F.expr("sum(entered - ended)").over(program_window) + F.col("ended")
    survival = (
        F.product(F.expr("1 - dropouts / at_risk"))
        .over(program_window)
        .alias("survival")
    )
    risk_table = event_counts.withColumn("at_risk", at_risk).filter("ended > 0")
    return risk_table.select(
        *_STATE_COLUMNS, "at_risk", "dropouts", "censored", survival
    )


def compute_completion_by_cohort(
    warehouse: Warehouse, assumptions: LossAssumptions = LossAssumptions()
) -> DataFrame:
    """Compute graduates, on-time graduates and mean time to degree per program and year of entry at level 1.

    Duration is measured in calendar terms, so it includes breaks and repeated levels. A degree is on
    time if it was earned within the nominal program length, regardless of which program awarded it.
    """
    facts = warehouse.facts(
        HALF_YEAR_COL, PERSON_ID_COLUMN, LEVEL_COL, optional=["motivo"]
    )
    students = facts.groupBy(PERSON_ID_COLUMN).agg(
        F.expr(
            f"min(struct({HALF_YEAR_COL}, id_hecho, id_carrera)) FILTER (WHERE {LEVEL_COL} = 1) AS entry"
        ),
        F.expr(
            f"min({HALF_YEAR_COL}) FILTER (WHERE motivo = '{GRADUATED}' AND NOT {DROPPED_COL}) AS degree"
        ),
    )
    entrants = students.selectExpr(
        "entry.id_carrera",
        f"int(entry.{HALF_YEAR_COL} div 2) AS entry_year",
        f"if(degree >= entry.{HALF_YEAR_COL}, degree - entry.{HALF_YEAR_COL} + 1, NULL) AS terms",
    )
    cohorts = warehouse.with_attributes(entrants, "carrera").groupBy(
        "carrera", "entry_year"
    )
    return cohorts.agg(
        F.count("*").alias("entrants"),
        F.count("terms").alias("graduates"),
        F.count_if(F.col("terms") <= assumptions.program_terms).alias("on_time"),
        F.avg("terms").alias("mean_terms"),
    ).withColumn("graduation_pct", percent("graduates", "entrants"))


def compute_outcome_probabilities(warehouse: Warehouse) -> DataFrame:
    """Compute the probabilities of eventual dropout and graduation from each program and level.

    Student transitions form a Markov chain. An onward transition always leads to a higher level, so
    one iteration per level gives the exact result and no convergence check is needed.
    """
    transitions = materialize(_compute_transitions(warehouse), "transitions")
    direct_outcomes = transitions.selectExpr(
        *_STATE_COLUMNS,
        "moves",
        "if(move = 'dropout', share, 0D) AS p_dropout",
        "if(move = 'graduation', share, 0D) AS p_graduate",
    )
    onward_transitions = broadcast_if_small(transitions).filter("move = 'onward'")
    agg_exprs = [
        F.max("moves").alias("moves"),
        *(F.sum(name).alias(name) for name in ("p_dropout", "p_graduate")),
    ]

    outcomes = direct_outcomes.groupBy(*_STATE_COLUMNS).agg(*agg_exprs)
    for step in range(1, transitions.select(LEVEL_COL).distinct().count()):
        next_state_outcomes = outcomes.selectExpr(
            "carrera AS to_program",
            f"{LEVEL_COL} AS to_level",
            "p_dropout",
            "p_graduate",
        )
        indirect_outcomes = onward_transitions.join(
            next_state_outcomes, ["to_program", "to_level"]
        ).selectExpr(
            *_STATE_COLUMNS, "moves", "share * p_dropout", "share * p_graduate"
        )
        outcomes = (
            direct_outcomes.union(indirect_outcomes)
            .groupBy(*_STATE_COLUMNS)
            .agg(*agg_exprs)
        )
        if step % _STEPS_PER_PLAN == 0:
            outcomes = materialize(outcomes, "outcomes")
    return outcomes


def _compute_transitions(warehouse: Warehouse) -> DataFrame:
    """Compute transition counts and probabilities for each state.

    The last row of a student who is still enrolled has a null ``move`` and is not counted.
    """
    states = warehouse.histories(optional=["carrera", "motivo"]).fillna(
        UNKNOWN_TEXT, ["carrera"]
    )
    next_state_cols = {
        name: F.when(
            ~F.col(DROPPED_COL), F.lead(source_col).over(student_history_window())
        )
        for name, source_col in (("to_program", "carrera"), ("to_level", LEVEL_COL))
    }
    transition_type = F.expr(f"""
        CASE WHEN {DROPPED_COL} THEN 'dropout'
             WHEN to_level IS NOT NULL THEN 'onward'
             WHEN motivo = '{GRADUATED}' THEN 'graduation' END
    """)
    return (
        states.withColumns(next_state_cols)
        .withColumn("move", transition_type)
        .groupBy(*_STATE_COLUMNS, "move", *next_state_cols)
        .agg(F.count("move").alias("made"))
        .withColumn("moves", F.sum("made").over(Window.partitionBy(*_STATE_COLUMNS)))
        .withColumn("share", F.try_divide("made", "moves"))
    )
