"""Test measures with arbitrary groupings and filters against a pure Python reference."""

import statistics
from datetime import date

import pytest

from rainledger.measures import MEASURE_NAMES, evaluate
from rainledger.measures.catalog import select_measures
from rainledger.measures.periods import PERIOD_MEASURES, period_measures
from rainledger.measures.totals import cube_measures
from rainledger.operators.star import Calendar, join_star, build_star_schema
from rainledger.queries.dashboard import measure_explorer
from rainledger.queries.per_order import fact_orders
from rainledger.sources.scratch import materialize
from tests.builders import collect_row_counts, make_df, collect_rows
from tests.comparison import same_value

NON_PERIOD_MEASURES = [name for name in MEASURE_NAMES if name not in PERIOD_MEASURES]


@pytest.fixture(scope="module")
def fact(spark, awkward_dir):
    return materialize(fact_orders(spark, awkward_dir))


@pytest.fixture(scope="module")
def orders(fact):
    return join_star(build_star_schema(fact)).toArrow().to_pylist()


def compute_expected_measures(orders: list[dict], context: dict) -> dict:
    """Compute all non-period measures for a filter context mapping columns to allowed values."""

    def get_values(column, filters=context, **overrides):
        conditions = (filters | overrides).items()
        matching_rows = (
            row
            for row in orders
            if all(row[name] in allowed for name, allowed in conditions)
        )
        return [row[column] for row in matching_rows if row[column] is not None]

    def sum_revenue(**overrides):
        amounts = get_values("order_revenue", **overrides)
        return round(sum(amounts), 2) if amounts else None

    def count(**overrides):
        return len(get_values("order_id", **overrides))

    def mean(values):
        return statistics.fmean(values) if values else None

    def pct(numerator, denominator):
        return 0 if not denominator else numerator and 100 * numerator / denominator

    def drop_filter(column):
        return {name: allowed for name, allowed in context.items() if name != column}

    rainy_revenue = sum_revenue(is_rainy=[True])
    dry_revenue = sum_revenue(is_rainy=[False])
    categories = [
        c for c in {row["main_category"] for row in orders} if count(main_category=[c])
    ]
    categories = [
        c for c in categories if c in context.get("main_category", categories)
    ]
    category_sales = {c: sum_revenue(main_category=[c]) for c in categories if c}
    rain_means = [mean(get_values("rain_mm", main_category=[c])) for c in categories]
    top_categories = sorted(
        c for c in category_sales if category_sales[c] == max(category_sales.values())
    )
    scores = get_values("review_score", drop_filter("review_score"))
    season_filter = {
        name: allowed for name, allowed in context.items() if name == "season"
    }
    return {
        "total_revenue": sum_revenue(),
        "total_orders": count(),
        "avg_ticket": mean(get_values("ticket_medio")),
        "avg_order_value": pct(sum_revenue(), 100 * count()),
        "avg_installments": mean(get_values("installments")),
        "revenue_share_pct": pct(sum_revenue(), sum_revenue(filters={})),
        "order_share_pct": pct(count(), len(orders)),
        "revenue_target": sum_revenue() and sum_revenue() * 1.15,
        "target_attainment_pct": 100 / 1.15 if sum_revenue() else 0,
        "rainy_revenue": rainy_revenue,
        "dry_revenue": dry_revenue,
        "rain_lift_pct": pct((rainy_revenue or 0) - (dry_revenue or 0), dry_revenue),
        "rainy_orders_pct": pct(count(is_rainy=[True]), count()),
        "electronics_rainy_revenue": sum_revenue(
            is_rainy=[True], main_category=["electronics"]
        ),
        "avg_order_temperature": mean(get_values("temp_mean_c")),
        "extreme_heat_orders": count(temp_band=["Muito quente"]),
        "avg_comfort_score": mean(get_values("comfort_score")),
        "season_revenue": sum_revenue(filters=season_filter),
        "season_share_pct": pct(
            sum_revenue(), sum_revenue(filters=drop_filter("season"))
        ),
        "avg_delay": mean(get_values("delivery_delay_days")),
        "rainy_avg_delay": mean(get_values("delivery_delay_days", is_rainy=[True])),
        "late_orders": count(is_late=[True]),
        "late_orders_pct": pct(count(is_late=[True]), count()),
        "avg_review": mean(get_values("review_score")),
        "satisfaction_score": mean([score for score in scores if score > 0]),
        "top_category": ", ".join(top_categories) or None,
        "category_mean_rain": mean([rain for rain in rain_means if rain is not None]),
    }


def assert_measures_match(row: dict, expected: dict) -> None:
    for name in NON_PERIOD_MEASURES:
        assert same_value(
            row[name], expected[name]
        ), f"{name} is not {expected[name]} in {row}"


@pytest.mark.parametrize(
    "by, where",
    [
        ([], {}),
        ([], {"season": ["Verão"], "is_rainy": [False], "region": ["nowhere"]}),
        (
            ["customer_city", "season"],
            {"is_late": [False], "temp_band": ["Frio", None]},
        ),
        (
            ["is_rainy", "main_category"],
            {"season": ["Verão", "Outono"], "is_rainy": [False]},
        ),
        (["review_score", "is_late"], {"main_category": ["party_supplies", None]}),
        (["review_score", "temp_band"], {}),
        (
            ["year", "category_group"],
            {"online_shopping_tendency": ["Alta"], "quarter": [1, 4]},
        ),
    ],
)
def test_measures_match_reference_implementation(fact, orders, by, where):
    result = evaluate(fact, NON_PERIOD_MEASURES, by, where).toArrow().to_pylist()

    filtered_orders = [
        row for row in orders if all(row[name] in where[name] for name in where)
    ]
    groups = (
        {tuple(row[name] for name in by) for row in filtered_orders} if by else {()}
    )
    assert len(result) == len(groups) > 0
    for row in result:
        group_filters = {name: [row[name]] for name in by}
        assert_measures_match(
            row, compute_expected_measures(orders, where | group_filters)
        )


def test_explorer_adds_empty_periods_and_keeps_orders_outside_calendar(
    spark, awkward_dir, orders
):
    result = (
        measure_explorer(spark, awkward_dir, by=["year_month"]).toArrow().to_pylist()
    )
    rows_by_month = {row["year_month"]: row for row in result}
    assert len(result) == 37
    for month, row in rows_by_month.items():
        assert_measures_match(
            row, compute_expected_measures(orders, {"year_month": [month]})
        )
    assert rows_by_month["2018-05"]["revenue_mom_pct"] == -100
    assert (
        rows_by_month["2018-05"]["revenue_ytd"]
        == rows_by_month["2018-04"]["revenue_ytd"]
    )


def create_sales_df(spark, revenue_by_day: dict):
    rows = [
        (date.fromisoformat(day), revenue) for day, revenue in revenue_by_day.items()
    ]
    return make_df(spark, {"purchase_date": "date", "order_revenue": "double"}, rows)


def test_mom_growth_and_ytd_handle_empty_calendar_month(spark):
    fact_df = create_sales_df(
        spark, {"2020-01-31": 100, "2020-03-01": 50, "2020-04-09": 75, "2020-05-01": 9}
    )
    calendar = Calendar(date(2020, 1, 1), date(2020, 4, 30))
    result_df = period_measures(
        fact_df, ["revenue_mom_pct", "revenue_ytd"], ["month"], {}, calendar
    )
    assert sorted(collect_rows(result_df)) == [
        (1, 100, 0, 100),
        (2, None, -100, 100),
        (3, 50, 0, 150),
        (4, 75, 50, 225),
    ]


@pytest.mark.parametrize(
    "by, where",
    [
        (["year_month"], {}),
        (["year", "month"], {"month": [3, 4]}),
        (["date"], {"year_month": ["2018-03"]}),
    ],
)
def test_fact_and_calendar_date_columns_give_same_results(spark, by, where):
    fact_df = create_sales_df(
        spark, {"2017-03-05": 10, "2018-01-31": 100, "2018-03-05": 50, "2018-04-05": 75}
    )
    measures = ["total_revenue", *PERIOD_MEASURES]
    calendar_rows = collect_row_counts(evaluate(fact_df, measures, by, where))
    fact_date_args = [f"purchase_{name}" for name in by], {
        f"purchase_{name}": where[name] for name in where
    }
    assert (
        collect_row_counts(evaluate(fact_df, measures, *fact_date_args))
        == calendar_rows
    )
    assert (50, None, 0, 10, 400, 150) in {row[len(by) :] for row in calendar_rows}


def test_previous_period_measures_shift_all_months_in_quarter(spark):
    fact_df = create_sales_df(
        spark,
        {"2017-04-01": 1, "2018-03-31": 20, "2018-05-05": 300, "2018-06-30": 4000},
    )
    measures = ["previous_month_revenue", "previous_year_revenue", "revenue_ytd"]
    result_df = period_measures(
        fact_df, measures, ["year", "quarter"], {"year": [2018], "quarter": [2]}
    )
    assert collect_rows(result_df) == [(2018, 2, 4300, 320, 1, 4320)]


def test_previous_month_clamps_days_and_uses_full_month_at_monthly_grain(spark):
    fact_df = create_sales_df(
        spark, {"2018-01-28": 1, "2018-01-31": 20, "2018-02-28": 300}
    )
    measures = ["previous_month_revenue"]
    daily_df = (
        period_measures(fact_df, measures, ["date"])
        .dropna(subset=measures)
        .select("date", *measures)
    )
    assert dict(collect_rows(daily_df)) == {
        date(2018, 2, 28): 1,
        **{date(2018, 3, day): 300 for day in range(28, 32)},
    }
    date_filter = {"date": lambda day: day.between("2018-02-01", "2018-03-31")}
    monthly_df = period_measures(fact_df, measures, ["month"], date_filter)
    assert sorted(collect_rows(monthly_df)) == [(2, 300, 21), (3, None, 300)]


def test_invalid_arguments_raise_descriptive_errors(fact):
    with pytest.raises(ValueError, match="Unknown measure 'profit'"):
        evaluate(fact, ["profit"])
    with pytest.raises(TypeError, match="collection of values"):
        evaluate(fact, ["total_orders"], where={"season": "Verão"})
    with pytest.raises(ValueError, match="overrules"):
        cube_measures(fact, select_measures("rainy_revenue"), ["is_rainy"])
    with pytest.raises(ValueError, match="before its start"):
        Calendar(date(2018, 1, 2), date(2018, 1, 1))
