"""End-to-end tests for the batch pipeline and its export."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from rainledger.operators.fact import FACT_SCHEMA
from rainledger.operators.star import build_star_schema
from rainledger.plans import export, full_run
from rainledger.queries import enrichment, per_order, sales, star
from tests.builders import (
    collect_row_counts,
    make_df,
    collect_rows,
    write_table,
    write_tables,
)
from tests.comparison import assert_same_table, run_sql
from tests.marketplace import (
    BARRA,
    SAO_BRAS,
    make_daily_response,
    make_geocode_response,
    write_marketplace,
)


class PipelineHarness:
    """Run the pipeline under one root directory and record the latest metrics for each stage."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root
        self.folders = (
            write_marketplace(root / "input"),
            str(root / "cache"),
            str(root / "output"),
        )
        self.reports = {}

    def run(self, **options) -> str:
        options.setdefault("progress", self.reports.__setitem__)
        return full_run.run(self.spark, *self.folders, **options)

    def cached(self) -> list:
        return [
            collect_row_counts(cache.read())
            for cache in full_run.open_caches(self.spark, self.folders[1])
        ]


def read_csv_rows(export_dir: str, name: str) -> list[dict]:
    rows = []
    for path in sorted(Path(export_dir, f"{name}.csv").glob("part-*")):
        with path.open(encoding="utf-8-sig", newline="") as file:
            rows += csv.DictReader(file, delimiter=";")
    return rows


def read_json_rows(export_dir: str, name: str) -> list[dict]:
    part_files = Path(export_dir, f"{name}.json").glob("part-*")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def read_fact_orders(export_dir: str) -> dict[str, dict]:
    return {row["order_id"]: row for row in read_csv_rows(export_dir, "fact_orders")}


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    pipeline = PipelineHarness(spark, tmp_path_factory.mktemp("shop"))
    return pipeline, pipeline.run()


def test_exported_fact_table_has_expected_columns_and_values(first_run):
    fact = read_fact_orders(first_run[1])
    assert sorted(fact) == ["o1", "o2", "o3", "o4", "o5", "o6"]
    assert list(fact["o1"]) == list(FACT_SCHEMA)
    assert fact["o1"].pop("heat_index").startswith("36,619")
    assert ";".join(fact["o1"].values()) == (
        "o1;c1;2018-01-06;2018;1;Saturday;23;são brás;SP;Sudeste;auto;40,3;3,0;43,3;2;20,15;3;"
        "boleto;4,5;True;True;True;Verão;Madrugada;31,5;;;12,5;;Desconhecido;Chuva intensa;"
        "Muito quente;1;-23,5;-40,5"
    )
    assert (fact["o2"]["customer_city"], fact["o2"]["main_category"]) == (
        BARRA,
        "unknown",
    )
    assert (fact["o3"]["weather_category"], fact["o3"]["main_category"]) == ("", "")


def test_exports_sorted_dimensions_and_single_summary_record(first_run):
    export_dir = first_run[1]
    geography = read_csv_rows(export_dir, "dim_geography")
    locations = [(row["customer_state"], row["customer_city"]) for row in geography]
    assert locations == [*sorted(locations[:-1]), ("", "")]
    categories = read_csv_rows(export_dir, "dim_category")
    assert [row["main_category"] for row in categories] == ["auto", "unknown"]

    (summary,) = read_json_rows(export_dir, "summary")
    assert datetime.fromisoformat(summary.pop("exported_at"))
    assert list(summary.values()) == [
        6,
        45.3,
        12.58,
        16.7,
        2,
        "2018-01-06",
        "2018-01-07",
    ]


def test_run_reports_stage_metrics_and_exports_pending_requests(first_run):
    pipeline, export_dir = first_run
    load_metrics = pipeline.reports["orders loaded"]
    assert list(map(str, load_metrics.values())) == [
        "6",
        "2018-01-06",
        "2018-01-07",
        "5",
    ]
    assert pipeline.reports["coordinates stored"] == {"new_cities": 4}
    assert pipeline.reports["orders enriched"] == pytest.approx(
        {"orders": 6, "orders_with_coordinates": 3, "weather_pct": 100 / 3}
    )
    assert list(pipeline.reports["rows exported"].values()) == [6, 1096, 6, 2, 7]
    assert read_json_rows(export_dir, "pending_geocodes") == [
        {"customer_city": "sem resposta", "geocode_query": "Sem Resposta,BR"}
    ]
    (request,) = read_json_rows(export_dir, "pending_weather")
    assert list(request.values()) == [
        "sem clima",
        "AM",
        -3.0,
        -40.5,
        "2018-01-06",
        "2018-01-07",
    ]


def test_rerun_is_idempotent_until_weather_retry_succeeds(spark, tmp_path):
    pipeline = PipelineHarness(spark, tmp_path)
    first_dir = pipeline.run()
    cache_files = sorted((tmp_path / "cache").rglob("*"))
    second_dir = pipeline.run()
    assert sorted((tmp_path / "cache").rglob("*")) == cache_files
    assert read_fact_orders(second_dir) == read_fact_orders(first_dir)
    assert export.get_latest_export_dir(spark, pipeline.folders[2]) == second_dir

    retry_responses = {
        "geocode_responses": [make_geocode_response(9, "lugar nenhum", -30.0)],
        "weather_responses": [
            make_daily_response(9, "sem clima", {"2018-01-06": 2}),
            make_daily_response(0, SAO_BRAS, {"2018-01-06": 0}),
        ],
    }
    for name, rows in retry_responses.items():
        write_table(tmp_path / "input" / f"{name}.parquet" / "2.parquet", name, rows)
    updated_fact = read_fact_orders(pipeline.run())
    assert [
        order_id
        for order_id, row in read_fact_orders(first_dir).items()
        if row != updated_fact[order_id]
    ] == ["o4"]
    assert updated_fact["o4"]["weather_category"] == "Chuva leve"


def test_interrupted_run_resumes_from_cache(spark, tmp_path, first_run):
    def interrupt_after_weather_commit(stage, metrics):
        if stage == "weather stored":
            raise InterruptedError

    pipeline = PipelineHarness(spark, tmp_path)
    with pytest.raises(InterruptedError):
        pipeline.run(weather_commits=2, progress=interrupt_after_weather_commit)
    assert [row[0] for row in pipeline.cached()[1]] == [BARRA, BARRA]

    assert read_fact_orders(pipeline.run()) == read_fact_orders(first_run[1])
    assert pipeline.cached() == first_run[0].cached()
    assert pipeline.reports["coordinates requested"] == {"cities": 1}
    assert pipeline.reports["weather requested"] == {"cities": 2}


def test_max_cities_limits_requests_but_not_orders(spark, tmp_path):
    pipeline = PipelineHarness(spark, tmp_path)
    fact = read_fact_orders(pipeline.run(max_cities=1))
    assert len(fact) == 6
    assert [{row[0] for row in rows} for rows in pipeline.cached()] == [
        {SAO_BRAS},
        {SAO_BRAS},
    ]


def test_run_without_api_responses_exports_all_orders(spark, tmp_path):
    export_dir = PipelineHarness(spark, tmp_path).run(
        responses_dir=str(tmp_path / "nothing")
    )
    assert [
        row["temp_mean_c"] + row["lat"] for row in read_fact_orders(export_dir).values()
    ] == [""] * 6
    assert len(read_json_rows(export_dir, "pending_geocodes")) == 5


def test_run_quarantines_malformed_record_and_exports_valid_orders(spark, tmp_path):
    pipeline = PipelineHarness(spark, tmp_path)
    orders_path = tmp_path / "input" / "shop_orders.csv"
    # Inject an unclosed quote to simulate a malformed record.
    orders_path.write_text(orders_path.read_text().replace("o2,c2", 'o2,"c2'))
    export_dir = pipeline.run()
    assert sorted(read_fact_orders(export_dir)) == ["o1", "o3", "o4", "o5", "o6"]
    assert pipeline.reports["records rejected"] == {"records": 1}
    (rejected,) = read_json_rows(export_dir, "rejected_records")
    assert (
        rejected["file_name"].endswith("shop_orders.csv")
        and rejected["line_number"] == 3
    )


@pytest.mark.parametrize("write", [star.run_summary, star.fact_locale_csv])
def test_second_write_to_same_directory_supersedes_first(
    spark, awkward_dir, empty_dir, tmp_path, write
):
    write(spark, awkward_dir, str(tmp_path))
    actual_df, expected_df = (
        write(spark, empty_dir, path).drop("exported_at")
        for path in (str(tmp_path), None)
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_ignores_stale_fact_table_in_source_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"shop_orders": [("new", None, "delivered")]})
    make_df(spark, FACT_SCHEMA, [("stale",)]).write.parquet(
        f"{data_dir}/fact_orders.parquet"
    )
    assert collect_rows(per_order.fact_orders(spark, data_dir).select("order_id")) == [
        ("new",)
    ]


def test_export_coerces_numbers_and_skips_missing_columns(spark, tmp_path):
    schema = dict.fromkeys(
        ["items_count", "order_revenue", "order_id", "note"], "string"
    )
    rows = [("2.0", "1.5", "a", "x"), ("2.5", "NaN", "b", "x"), ("?", "?", "c")]
    orders_df = make_df(spark, schema, rows)
    assert sorted(
        read_csv_rows(export.export_star(orders_df, tmp_path), "fact_orders"), key=str
    ) == [
        {"order_id": "a", "order_revenue": "1,5", "items_count": "2"},
        {"order_id": "b", "order_revenue": "", "items_count": ""},
        {"order_id": "c", "order_revenue": "", "items_count": ""},
    ]


def test_reports_on_export_match_reports_on_sources(spark, awkward_dir, tmp_path):
    export_dir = export.export_star(per_order.fact_orders(spark, awkward_dir), tmp_path)
    for name in ("sales_by_weather", "payment_mix", "revenue_target_by_month"):
        expected = run_sql(getattr(sales, f"{name.upper()}_SQL"), awkward_dir)
        assert_same_table(getattr(sales, name)(spark, export_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_summary_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    summary_df = star.run_summary(spark, data_dir).drop("exported_at")
    assert_same_table(summary_df, run_sql(star.RUN_SUMMARY_FIGURES_SQL, data_dir))


@pytest.mark.parametrize(
    "refresh", [enrichment.refresh_coordinates, enrichment.refresh_weather_store]
)
def test_cache_refresh_is_idempotent(spark, awkward_dir, tmp_path, refresh):
    initial_counts = collect_row_counts(refresh(spark, awkward_dir, str(tmp_path)))
    initial_files = sorted(tmp_path.rglob("*"))
    assert (
        collect_row_counts(refresh(spark, awkward_dir, str(tmp_path))) == initial_counts
    )
    assert sorted(tmp_path.rglob("*")) == initial_files


def test_star_schema_views_support_sql_queries(spark, first_run):
    build_star_schema(export.read_exported_fact(spark, first_run[1])).register_views()
    query = "select count(*) from fact_orders natural join dim_weather where is_precipitation"
    assert collect_rows(spark.sql(query)) == [(1,)]
