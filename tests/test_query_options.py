"""Test named queries with non-default options."""

from datetime import date

import pytest

from rainledger.operators.star import Calendar
from rainledger.queries import (
    dashboard,
    enrichment,
    growth,
    hourly,
    quality,
    sales,
    star,
)
from tests.builders import collect_rows


@pytest.mark.parametrize("max_cities", [None, 0, 3])
def test_max_cities_keeps_cities_with_lowest_order_ids(spark, awkward_dir, max_cities):
    city_count = quality.order_profile(spark, awkward_dir).first().cities
    capped_df = enrichment.capped_city_list(spark, awkward_dir, max_cities).orderBy(
        "first_order_id"
    )
    all_cities_df = enrichment.capped_city_list(spark, awkward_dir, city_count).orderBy(
        "position"
    )
    assert (
        collect_rows(capped_df)
        == collect_rows(all_cities_df)[: max_cities or city_count]
    )


def test_extended_calendar_includes_all_dated_orders(spark, awkward_dir):
    calendar = Calendar(date(2015, 12, 31), date(2019, 1, 1))
    expected = dashboard.measure_explorer(
        spark,
        awkward_dir,
        ["total_orders", "total_revenue"],
        by=[],
        where={"purchase_date": lambda day: day.isNotNull()},
    ).first()
    dim_date_df = star.dim_date(spark, awkward_dir, calendar)
    assert collect_rows(dim_date_df.selectExpr("count(*)", "sum(orders)")) == [
        (1098, expected.total_orders)
    ]
    for query in (growth.annual_growth_by_city, growth.revenue_mom_by_state):
        (revenue,) = (
            query(spark, awkward_dir, calendar).selectExpr("sum(total_revenue)").first()
        )
        assert revenue == pytest.approx(expected.total_revenue, abs=0.005)


def test_target_factor_determines_attainment(spark, sample_dir):
    targets_df = sales.revenue_target_by_month(spark, sample_dir, factor=2)
    assert collect_rows(targets_df.select("target_attainment_pct").distinct()) == [
        (50,)
    ]


def test_history_requests_use_given_time_zone(spark, awkward_dir):
    requests_df = hourly.hourly_weather_requests(
        spark, awkward_dir, zone="America/Manaus"
    )
    midnight_df = requests_df.where(
        "requested_for = timestamp_ntz '2016-01-01 00:00:00'"
    )
    assert collect_rows(midnight_df.select("start_epoch").distinct()) == [
        (1451606400 + 4 * 3600,)
    ]
