"""Tests for each CLI command."""

from pathlib import Path

import pytest

from rainledger.cli import main
from rainledger.plans.ingest import read_ingested
from rainledger.queries import discover_queries
from rainledger.streaming.orders import review_scores_table
from tests.builders import collect_rows, write_table
from tests.marketplace import write_marketplace


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args) -> str:
        main(list(map(str, args)), spark)
        return capsys.readouterr().out

    return run_cli


def test_list_describes_every_query(command):
    output = command("list")
    assert all(f"  {name}: " in output for name in discover_queries())


def test_import_run_query_and_explore(spark, command, tmp_path):
    (tmp_path / "old.json").write_text(
        '{"sem resposta": {"lat": 1, "lon": 2}, "perdida": null}'
    )
    cache_args = ["--cache", tmp_path / "cache"]
    assert "2 cities" in command(
        "import-caches", *cache_args, "--coordinates", tmp_path / "old.json"
    )

    input_dir = write_marketplace(tmp_path / "input")
    Path(input_dir, "produtos.csv").write_text(
        "product_id,product_category_name\np1,brinquedos\n"
    )
    input_args = ["--input", input_dir, "--files", "products=produtos.csv"]
    export_dir = command(
        "run", *input_args, *cache_args, "--output", tmp_path / "output"
    ).strip()
    assert "toys" in command("query", "dim_category", "--data", export_dir)
    assert "Chuva intensa" in command("query", "sales_by_weather", "--data", export_dir)

    filters = [
        "is_rainy=false",
        "customer_state=AM",
        "customer_state=",
        "purchase_year=2018",
    ]
    result_dir = tmp_path / "result"
    options = [
        "--data",
        export_dir,
        "--save",
        result_dir,
        "--by",
        "lat",
        "--where",
        *filters,
    ]
    command("explore", "total_orders", *options)
    assert sorted(collect_rows(spark.read.parquet(str(result_dir)))) == [
        (-3.0, 1),
        (1.0, 1),
    ]


def test_ingest(spark, command, awkward_dir, tmp_path):
    command("ingest", "items", "--data", awkward_dir, "--output", tmp_path)
    assert all(df.count() for df in read_ingested(spark, "items", tmp_path))


def test_stream(spark, command, tmp_path):
    write_table(
        tmp_path / "shop_orders.parquet", "shop_orders", [("o1", "c1", "delivered")]
    )
    write_table(
        tmp_path / "landing" / "1.parquet", "order_reviews", [("o1", 4), ("o1", 5)]
    )
    path_args = ["--landing", tmp_path / "landing", "--table", tmp_path / "scores"]
    with pytest.raises(SystemExit, match="needs --data"):
        command("stream", "review-scores", *path_args)
    command("stream", "review-scores", *path_args, "--data", tmp_path)
    assert (
        review_scores_table(spark, tmp_path / "scores").read().first().review_score
        == 4.5
    )
