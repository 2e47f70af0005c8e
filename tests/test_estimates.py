"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from termwise import plain_sql
from termwise.model import FACT_ENROLLMENT
from termwise.plans.estimates.queries import (
    approx_frequent_values,
    approx_kpi_students,
    approx_measure_quantiles,
)
from termwise.plans.estimates.sketches import (
    IDENTIFYING_FIELDS,
    MEASURES,
    roll_up_summaries,
    student_summaries,
)
from termwise.warehouse import Warehouse
from tests.support import run_sql, get_sample_folder, collect_tuples

FACTS_SQL = f"({plain_sql.statement('described_facts')})"


@pytest.fixture(params=["sf0.1", "rough"])
def folder(request, rough_folder):
    return (
        rough_folder if request.param == "rough" else get_sample_folder(request.param)
    )


def run_reference_sql(sql: str, folder: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def test_approx_distinct_students_within_error_bound(spark, folder):
    expected = run_reference_sql(
        f"""SELECT carrera, term, count(*), count(DISTINCT numero_identificacion) AS students,
                   count(DISTINCT numero_identificacion) FILTER (dropped) AS dropouts
            FROM {FACTS_SQL} WHERE numero_identificacion IS NOT NULL AND carrera IS NOT NULL AND term IS NOT NULL
            GROUP BY CUBE (carrera, term)""",
        folder,
    )
    estimates = {
        row[:2]: row[2:] for row in collect_tuples(approx_kpi_students(spark, folder))
    }
    assert len(estimates) == len(expected)
    for program, term, fact_count, *distinct_counts in expected:
        assert estimates[program, term] == (
            fact_count,
            *(pytest.approx(count, rel=0.05, abs=3) for count in distinct_counts),
        )


def test_approx_quantiles_within_rank_error_bound(spark, folder):
    values_by_group = {
        (program, measure): sorted_values
        for measure, source in MEASURES.items()
        for program, sorted_values in run_reference_sql(
            f"""SELECT carrera, list({source}::DOUBLE ORDER BY {source}) FROM {FACTS_SQL}
                WHERE carrera IS NOT NULL AND semestre IS NOT NULL AND {source} > 0 GROUP BY carrera""",
            folder,
        )
    }
    rows = collect_tuples(approx_measure_quantiles(spark, folder))
    assert len(rows) == 6 * len(values_by_group)
    for program, measure, percentile, observations, estimate in rows:
        sorted_values = values_by_group[program, measure]
        target_rank = observations * percentile / 100
        tolerance = 0.005 * observations + 1
        first_rank = bisect_left(sorted_values, estimate) + 1
        last_rank = bisect_right(sorted_values, estimate)
        assert observations == len(sorted_values) and first_rank <= last_rank
        assert first_rank - tolerance <= target_rank <= last_rank + tolerance


def test_approx_frequent_values_within_error_bound(spark, folder):
    rows = collect_tuples(approx_frequent_values(spark, folder))
    for field in IDENTIFYING_FIELDS:
        counts = Counter(
            dict(
                run_reference_sql(
                    f"SELECT {field}::VARCHAR, count({field}) FROM matriculas GROUP BY ALL",
                    folder,
                )
            )
        )
        total_count, reported = counts.total(), {
            value: stats for name, value, *stats in rows if name == field
        }
        assert {
            value for value, count in counts.items() if count >= 0.001 * total_count
        } <= reported.keys()
        for value, (estimate, non_null_count) in reported.items():
            assert non_null_count == total_count
            assert (
                abs(estimate - counts[value]) <= 0.0005 * total_count <= counts[value]
            )


def test_estimates_are_invariant_to_duplicates_and_row_order(spark):
    def compute_estimates(facts):
        summaries = student_summaries(
            Warehouse.of(warehouse.tables() | {FACT_ENROLLMENT: facts}),
            precision_bits=8,
        )
        return [
            collect_tuples(roll_up_summaries(summaries, *keys).drop("facts"))
            for keys in (("carrera", "term"), ("term",), ())
        ]

    warehouse = Warehouse.read(spark, get_sample_folder("sf0.01"))
    facts = warehouse[FACT_ENROLLMENT]
    assert compute_estimates(facts.union(facts).repartition(5)) == compute_estimates(
        facts
    )
