"""Test sketch-based approximate queries against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from rainledger.queries.common_sql import FACT
from rainledger.queries.quality import approx_monthly_reach
from rainledger.queries.sales import approx_ticket_quantiles
from tests.builders import collect_rows
from tests.comparison import run_sql

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["large_sample_dir", "awkward_dir", "empty_dir"]
)


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(f"WITH {FACT} {sql}", data_dir).to_pylist()
    ]


@parametrize_datasets
def test_approx_reach_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = query_exact_rows(
        """SELECT grouping(year_month) = 1, year_month, count(*), count(DISTINCT customer_id),
            count(DISTINCT customer_city) FROM fact GROUP BY ROLLUP (year_month)""",
        data_dir,
    )
    estimates = {
        row[:2]: row[2:] for row in collect_rows(approx_monthly_reach(spark, data_dir))
    }
    assert len(estimates) == len(exact_rows)
    for is_total, month, order_count, *distinct_counts in exact_rows:
        assert estimates[is_total, month][0] == order_count
        assert list(estimates[is_total, month][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


@parametrize_datasets
def test_ticket_quantiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = query_exact_rows(
        """SELECT weather_category, list(ticket_medio ORDER BY ticket_medio)
        FROM fact WHERE ticket_medio IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        row[0]: row[1:]
        for row in collect_rows(approx_ticket_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(exact_rows)
    for category, tickets in exact_rows:
        count, *quantiles = estimates[category]
        assert count == len(tickets) and quantiles == sorted(quantiles)
        rank_tolerance = 0.002 * count + 1
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(tickets, quantile) <= probability * count + rank_tolerance
            )
            assert (
                bisect_right(tickets, quantile) >= probability * count - rank_tolerance
            )
