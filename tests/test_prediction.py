"""Prediction tests. Models are evaluated on held-out terms and must be free of target leakage."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from termwise import plain_sql
from termwise.model import (
    DEBT_COLUMN,
    FACT_ENROLLMENT,
    GRADE_COLUMN,
    GRADUATED,
    LOSS_COLUMN,
    PERSON_ID_COLUMN,
)
from termwise.operators.regression import fit_logistic
from termwise.plans.prediction import queries
from termwise.plans.prediction.audit import evaluate_risk_predictions
from termwise.plans.prediction.dropout import (
    compute_dropout_odds_ratios,
    dropout_risks,
    compute_expected_losses,
    explain_risk_scores,
)
from termwise.plans.prediction.forecast import compute_enrollment_forecast
from termwise.plans.prediction.grades import expected_grades
from termwise.plans.prediction.segments import cluster_students
from termwise.warehouse import (
    DROPOUT_DATE_COL,
    HALF_YEAR_COL,
    START_DATE_COL,
    Warehouse,
)
from tests.support import (
    run_sql,
    get_sample_folder,
    build_test_warehouse,
    collect_tuples,
)

FACTS_SQL = f"({plain_sql.statement('described_facts')})"
HISTORIES_SQL = f"({plain_sql.statement('histories')})"


@pytest.fixture(params=["sf0.01", "rough"])
def folder(request, rough_folder):
    return (
        rough_folder if request.param == "rough" else get_sample_folder(request.param)
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def fit_logistic_regression(pdf: pd.DataFrame) -> dict[str, float]:
    """Fit a logistic regression of ``dropped`` on all other columns using Newton's method."""
    feature_cols = pdf.columns.drop("dropped")
    labels = pdf.dropped.to_numpy()
    features = pdf[feature_cols].to_numpy()
    weights = np.zeros(len(feature_cols))
    for _ in range(40):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features, features.T @ (labels - probs)
        )
    return dict(zip(feature_cols, weights))


def test_scores_every_recent_enrollment(spark, folder):
    scored_df = queries.predict_dropout(spark, folder)
    expected = run_sql(
        f"SELECT id_hecho, dropped FROM {HISTORIES_SQL} WHERE year(start_day) >= 2023",
        folder,
    )
    assert dict(collect_tuples(scored_df, "id_hecho", "dropped")) == dict(
        zip(*expected.to_pydict().values())
    )
    assert to_pandas(scored_df).risk.between(0, 1).all()


def test_dropout_risk_meets_auc_and_calibration_thresholds(spark):
    scored = to_pandas(queries.predict_dropout(spark, get_sample_folder("sf0.01")))
    dropout_scores = scored.risk[scored.dropped].to_numpy()
    retained_scores = scored.risk[~scored.dropped].to_numpy()
    assert (dropout_scores[:, None] > retained_scores).mean() >= 0.64
    assert scored.risk.mean() == pytest.approx(scored.dropped.mean(), abs=0.03)


def test_grade_model_outperforms_mean_baseline(spark):
    folder = get_sample_folder("sf0.01")
    samples = run_sql(
        f"""SELECT id_hecho, {GRADE_COLUMN}::DOUBLE AS grade, year(start_day) < 2023 AS training FROM {HISTORIES_SQL}
            WHERE {GRADE_COLUMN} > 0
            QUALIFY row_number() OVER (PARTITION BY {PERSON_ID_COLUMN} ORDER BY semestre) > 1 AND start_day IS NOT NULL""",
        folder,
    ).to_pandas()
    predictions = to_pandas(queries.predict_term_grade(spark, folder)).astype(
        {"grade": float}
    )
    assert sorted(predictions.id_hecho) == sorted(samples.id_hecho[~samples.training])
    assert predictions.predicted_grade.between(0, 5).all()
    baseline_error = np.linalg.norm(
        predictions.grade - samples.grade[samples.training].mean()
    )
    assert (
        np.linalg.norm(predictions.grade - predictions.predicted_grade)
        <= 0.7 * baseline_error
    )


@pytest.mark.parametrize(
    ("predict", "result"),
    [(dropout_risks, "risk"), (expected_grades, "predicted_grade")],
)
def test_predictions_do_not_leak_same_term_outcomes(spark, predict, result):
    warehouse = Warehouse.read(spark, get_sample_folder("sf0.001"))
    last_terms = (
        warehouse.histories()
        .groupBy(PERSON_ID_COLUMN)
        .agg(F.max_by("id_hecho", "semestre"))
        .collect()
    )
    is_perturbed = F.col("id_hecho").isin([fact_id for _, fact_id in last_terms]) & (
        F.col(START_DATE_COL) > 20230000
    )
    outcomes = {
        DROPOUT_DATE_COL: F.lit(20251201),
        GRADE_COLUMN: F.when(F.col(GRADE_COLUMN) > 0, 1),
        "id_motivo": F.lit(None),
        "cantidad_materias_perdidas": F.lit("5 o mas"),
        **dict.fromkeys((LOSS_COLUMN, DEBT_COLUMN), F.lit(9)),
    }
    overrides = {
        name: F.when(is_perturbed, value).otherwise(F.col(name))
        for name, value in outcomes.items()
    }
    facts_df = warehouse[FACT_ENROLLMENT].withColumns(overrides)
    perturbed = Warehouse.of(warehouse.tables() | {FACT_ENROLLMENT: facts_df})
    before, after = (
        dict(collect_tuples(predict(source), "id_hecho", result))
        for source in (warehouse, perturbed)
    )
    assert after == pytest.approx(before)


def test_odds_ratios_match_maximum_likelihood_estimate(spark, folder):
    samples = (
        run_sql(
            f"""SELECT dropped, 1 AS intercept, {GRADE_COLUMN} AS grade, {DEBT_COLUMN} > 0 AS in_debt, semestre AS level,
                   estrato AS stratum, edad AS age
            FROM {FACTS_SQL}
            WHERE semestre >= 1 AND {GRADE_COLUMN} > 0 AND {DEBT_COLUMN} IS NOT NULL AND edad >= 14 AND estrato SIMILAR TO '[1-6]'""",
            folder,
        )
        .to_pandas()
        .astype(float)
    )
    odds_ratios = collect_tuples(queries.dropout_odds_model(spark, folder))
    coefficients = {factor: np.log(ratio) for factor, ratio, _ in odds_ratios}
    assert coefficients == pytest.approx(fit_logistic_regression(samples), abs=1e-8)
    assert {observations for _, _, observations in odds_ratios} == {len(samples)}


def test_fit_converges_on_heavily_duplicated_rows(spark):
    training_df = (
        spark.range(600_000)
        .selectExpr("if(id % 3 = 0, 0, id) AS serial")
        .selectExpr(
            "serial % 5 AS grade",
            "serial % 7 + 20 AS age",
            "serial = 0 OR pmod(hash(serial), 40) < serial % 5 AS dropped",
        )
    )
    model = fit_logistic(training_df, "dropped", ["grade", "age"], discrete=True)
    expected = fit_logistic_regression(
        to_pandas(training_df).assign(intercept=1).astype(float)
    )
    assert {"intercept": model.intercept, **model.weights} == pytest.approx(
        expected, abs=1e-8
    )


def test_models_handle_perfect_separation(spark):
    def make_enrollment(index: int) -> dict:
        at_risk = index % 2 == 0
        start = 20220201 if index < 20 else 20230201
        return {
            "estrato": "2",
            "dropped": at_risk,
            GRADE_COLUMN: 1 if at_risk else 4,
            DEBT_COLUMN: int(at_risk),
            START_DATE_COL: start,
        }

    warehouse = build_test_warehouse(
        spark, *(make_enrollment(i) | {"carrera": str(i % 2)} for i in range(30))
    )
    assert compute_dropout_odds_ratios(warehouse).count() == 6
    assert to_pandas(dropout_risks(warehouse)).risk.between(0, 1).all()
    assert set(
        collect_tuples(cluster_students(warehouse), "mean_grade", "segment")
    ) == {(1, 1), (4, 2)}


def test_odds_factors_fully_explain_risk_score(spark):
    explanations = to_pandas(
        explain_risk_scores(
            Warehouse.read(spark, get_sample_folder("sf0.01")), reasons=99
        )
    )
    explanations["effect"] = np.log(explanations.odds_factor)
    by_student = explanations.sort_values("position").groupby(PERSON_ID_COLUMN)
    residuals = (
        np.log(by_student.risk.first() / (1 - by_student.risk.first()))
        - by_student.effect.sum()
    )
    assert residuals.std() < 1e-9
    assert by_student.effect.apply(
        lambda effects: effects.abs().round(12).is_monotonic_decreasing
    ).all()
    low_grades = explanations[explanations.value.str.match(r"mean 2\.[0-5], last 2")]
    assert len(low_grades) > 0 and (low_grades.odds_factor > 1).all()


def test_audit_metrics_match_pairwise_reference(spark, rough_folder):
    warehouse = Warehouse.read(spark, rough_folder)
    risks_df = warehouse[FACT_ENROLLMENT].selectExpr(
        "id_hecho", "id_hecho % 17 / 16 AS risk"
    )
    facts = to_pandas(
        warehouse.facts(HALF_YEAR_COL, PERSON_ID_COLUMN, optional=["genero"]).join(
            risks_df, "id_hecho"
        )
    )
    metrics = {
        row[:2]: row[2:]
        for row in collect_tuples(evaluate_risk_predictions(warehouse, risks_df))
    }
    groups = {("all", "all"): facts, ("genero", None): facts[facts.genero.isna()]}
    for key, group in (
        groups | {("genero", label): rows for label, rows in facts.groupby("genero")}
    ).items():
        risk_diffs = (
            group.risk[group.dropped].to_numpy()[:, None]
            - group.risk[~group.dropped].to_numpy()
        )
        auc = (np.sign(risk_diffs).mean() + 1) / 2 if risk_diffs.size else None
        brier = ((group.risk - group.dropped) ** 2).mean()
        assert metrics[key] == pytest.approx(
            (len(group), group.dropped.mean(), group.risk.mean(), brier, auc)
        )


def test_expected_loss_ranks_only_enrolled_students(spark):
    history = [{"dropped": i < 2} for i in range(9)]
    latest = [
        {"student": "a", "level": 9},
        {"student": "b", "level": 8},
        {"dropped": True},
        {"motivo": GRADUATED},
    ]
    ranked_df = compute_expected_losses(
        build_test_warehouse(
            spark, *history, *(fact | {START_DATE_COL: 20200801} for fact in latest)
        )
    )
    assert collect_tuples(
        ranked_df,
        "position",
        PERSON_ID_COLUMN,
        "risk",
        "exposure",
        "expected_loss",
        "cumulative_pct",
    ) == [
        (
            1,
            "b",
            pytest.approx(0.25),
            215.25,
            Decimal("53.81"),
            pytest.approx(100 * 53.81 / 80.06),
        ),
        (2, "a", pytest.approx(0.25), 105, Decimal("26.25"), pytest.approx(100)),
    ]


def test_segments_are_compact(spark):
    students = to_pandas(queries.segment_students(spark, get_sample_folder("sf0.01")))
    features = students[["mean_grade", "debt_share", "last_level"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(students.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == students.segment).mean() >= 0.97
    assert (
        distances[range(len(students)), students.segment - 1].sum()
        <= 0.4 * (scaled.to_numpy() ** 2).sum()
    )


def test_assigns_segment_to_every_graded_student(spark, folder):
    expected = run_sql(
        f"""SELECT {PERSON_ID_COLUMN}, avg({GRADE_COLUMN}::DOUBLE) FILTER ({GRADE_COLUMN} > 0) AS mean_grade,
                   count(*) FILTER ({DEBT_COLUMN} > 0) / count(*) AS debt_share, max(semestre) AS last_level
            FROM {HISTORIES_SQL} GROUP BY ALL HAVING mean_grade IS NOT NULL ORDER BY ALL""",
        folder,
    ).to_pandas()
    students = to_pandas(queries.segment_students(spark, folder)).sort_values(
        PERSON_ID_COLUMN, ignore_index=True
    )
    assert students.pop("segment").between(1, 5).all()
    pd.testing.assert_frame_equal(students, expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_comparable_to_seasonal_naive_baseline(spark, scale):
    folder = get_sample_folder(scale)
    baseline = run_sql(
        f"SELECT carrera, term + 10 AS term, count(*) AS repeated FROM {FACTS_SQL} GROUP BY ALL",
        folder,
    )
    forecasts = to_pandas(queries.forecast_enrollments(spark, folder))
    backtest = (
        forecasts[forecasts.kind == "backtest"]
        .merge(baseline.to_pandas(), how="left")
        .fillna(0)
    )
    assert (forecasts.groupby("carrera").size() == 4).all()
    assert (backtest.actual - backtest.forecast).abs().sum() <= 1.3 * (
        backtest.actual - backtest.repeated
    ).abs().sum()


def test_backtest_uses_only_earlier_terms_and_zero_fills_empty_terms(spark):
    def run_forecast(*recent_start_dates):
        start_dates = [20220801] * 6 + [20230201, 20230801, *recent_start_dates]
        forecast_df = compute_enrollment_forecast(
            build_test_warehouse(
                spark, *({START_DATE_COL: start} for start in start_dates)
            )
        )
        return collect_tuples(forecast_df, "term", "kind", "actual", "forecast")

    low_volume = run_forecast(20240801)
    high_volume = run_forecast(*[20240201, 20240801] * 9)
    assert [row[:3] for row in low_volume] == [
        (20241, "backtest", 0),
        (20242, "backtest", 1),
        (20251, "future", None),
        (20252, "future", None),
    ]
    assert [row[3] for row in low_volume[:2]] == [row[3] for row in high_volume[:2]]
    assert min(row[3] for row in low_volume) >= 0


def test_single_fact_in_later_term_does_not_shift_current_term(spark):
    history = [{"dropped": True}, *[{}] * 5]
    enrolled = [{START_DATE_COL: 20200801}] * 5
    warehouse = build_test_warehouse(
        spark, *history, *enrolled, {START_DATE_COL: 20260201}
    )
    assert collect_tuples(compute_expected_losses(warehouse), "term") == [(20202,)] * 5
    assert collect_tuples(
        explain_risk_scores(warehouse, reasons=1, term=20261), "term", "id_hecho"
    ) == [(20261, 12)]
