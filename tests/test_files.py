"""Tests for the CSV and JSON readers and writers. All malformed files are synthetic."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rainledger.plans.ingest import ingest_records, read_ingested
from rainledger.sources import caches
from rainledger.sources.csv_records import parse_records
from rainledger.sources.csv_sources import CsvTables, read_csv_table, write_csv_table
from rainledger.sources.locale_csv import (
    inspect_locale_csv,
    read_locale_csv,
    write_locale_csv,
)
from rainledger.sources.schemas import DAILY_READINGS, MONEY, SOURCES
from tests.builders import collect_row_counts, make_df, collect_rows

TEXTS = [None, "", "NA", " ", "\t", " a ", "\u2028", "#b", "c;d,e", 'f"g', '"']
TEXTS += ["h\ni", "j\r\nk", "l\r", "m\\", "\0", "ç🙂"]


def read_part_files(directory) -> list[bytes]:
    return [path.read_bytes() for path in sorted(directory.glob("part-*"))]


def test_sources_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "order_items.csv").write_text(
        "\ufeffnote,price,order_id,order_item_id\r\n"
        '"a ""b"",\r\nc",9.90,o1,2.0\r\nd,"9,90",NA,2.5\r\n',
        newline="",
    )
    assert collect_row_counts(CsvTables(spark, tmp_path)["order_items"]) == {
        ("o1", 2, None, Decimal("9.90"), None): 1,
        (None, None, None, None, None): 1,
    }


@pytest.mark.parametrize("split_size", ["16", "128m"])
@pytest.mark.parametrize("first_name", ["id", '"id"'])
def test_strips_bom_from_first_column_name(
    spark, tmp_path, configure, first_name, split_size
):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    (tmp_path / "a.csv").write_text(
        f"{first_name},name\n1,velas\n2,redes\n", encoding="utf-8-sig"
    )
    df = read_csv_table(spark, str(tmp_path), {"id": "bigint", "name": "string"})
    assert sorted(collect_rows(df)) == [(1, "velas"), (2, "redes")]


def test_missing_key_column_raises(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        "product_id;product_category_name\np1;velas\n"
    )
    with pytest.raises(ValueError, match="no column product_id"):
        CsvTables(spark, tmp_path)["products"]


def test_resolves_column_order_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("product_id,product_category_name\np1,velas\n")
    (tmp_path / "b.csv").write_text("product_category_name,product_id\nredes,p2\n")
    products_df = read_csv_table(spark, str(tmp_path), SOURCES["products"])
    assert sorted(collect_rows(products_df)) == [("p1", "velas"), ("p2", "redes")]


def test_parse_records_accepts_header_with_bom(spark):
    records_df = make_df(
        spark, "csv_records", [(1, "a.csv", "reviews", "\ufefforder_id,note", "o1,x")]
    )
    assert collect_rows(parse_records(records_df, "reviews").select("order_id")) == [
        ("o1",)
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = {
        "text": "string",
        "at": "timestamp_ntz",
        "amount": MONEY,
        "count": "bigint",
    }
    dst_gap_timestamp = datetime(2017, 10, 15, 0, 30, 0, 123456)
    rows = [
        (text, dst_gap_timestamp, Decimal("-9999999999999999.99"), 2**62 + 1)
        for text in TEXTS
    ]
    df = make_df(spark, schema, [*rows, (None,) * 4])
    write_csv_table(df, str(tmp_path / "t"))
    assert collect_row_counts(
        read_csv_table(spark, str(tmp_path / "t"), schema, ())
    ) == collect_row_counts(df)


def test_compressed_csv_is_smaller_and_preserves_values(spark, tmp_path):
    schema = {"id": "bigint", "text": "string"}
    df = make_df(spark, schema, list(enumerate(TEXTS * 200))).coalesce(1)
    write_csv_table(df, str(tmp_path / "plain"))
    write_csv_table(df, str(tmp_path / "small"), compressed=True)
    assert collect_row_counts(
        read_csv_table(spark, str(tmp_path / "small"), schema, ())
    ) == collect_row_counts(df)
    (plain_file,), (gzip_file,) = tmp_path.glob("plain/part-*"), tmp_path.glob(
        "small/part-*.gz"
    )
    assert gzip_file.stat().st_size < plain_file.stat().st_size / 2


@pytest.mark.parametrize("note", ['"a,b"', '"a\nb"'])
def test_large_file_is_partitioned_even_with_multiline_fields(
    spark, tmp_path, configure, note
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    path = tmp_path / "large.csv"
    path.write_text("id,note\n" + "".join(f"{n},{note}\n" for n in range(3000)))
    df = read_csv_table(spark, str(path), {"id": "bigint", "note": "string"})
    assert sorted(collect_rows(df)) == [(n, note.strip('"')) for n in range(3000)]
    assert df.rdd.getNumPartitions() > 1
    assert sum("/lines/" in name for name in df.inputFiles()) > 5


def test_locale_csv_writes_expected_bytes(spark, tmp_path):
    schema = {"a": "string", "b": "double", "c": "boolean", "d": "date", "e": "bigint"}
    rows = [
        ("a;b", 1.5, True, None, -3),
        (' é"', 13221498.1, False, date(2018, 1, 2), None),
    ]
    assert (
        write_locale_csv(make_df(spark, schema, rows).coalesce(1), str(tmp_path / "t"))
        == 2
    )
    expected = 'a;b;c;d;e\n"a;b";1,5;True;;-3\n" é""";13221498,1;False;2018-01-02;\n'
    assert read_part_files(tmp_path / "t") == [expected.encode("utf-8-sig")]


def test_locale_csv_round_trip_with_multiple_part_files(spark, tmp_path):
    schema = {"text": "string", "number": "double", "flag": "boolean"}
    numbers = [None, 0.1 + 0.2, -1e-9, 1e22, math.inf]
    df = make_df(
        spark, schema, [(text, n, bool(text)) for text in TEXTS for n in numbers]
    )
    path = str(tmp_path / "t")
    write_locale_csv(df.repartition(3), path)
    assert collect_row_counts(
        read_locale_csv(spark, path, schema)
    ) == collect_row_counts(df)
    assert collect_rows(inspect_locale_csv(spark, path)) == [
        (df.count(), "text;number;flag", True)
    ]
    assert [content[:3] for content in read_part_files(tmp_path / "t")] == [
        b"\xef\xbb\xbf"
    ] * 3


def test_inspect_locale_csv_detects_missing_bom(spark, tmp_path):
    (tmp_path / "a.csv").write_text("é;b\n1;2\n", encoding="utf-8-sig")
    (tmp_path / "b.csv").write_text("é;b\n1;2\n\ufeff3;4\n", encoding="utf-8")
    assert collect_rows(inspect_locale_csv(spark, str(tmp_path))) == [(3, "é;b", False)]


def test_coordinate_json_preserves_geocode_misses_and_city_names(spark, tmp_path):
    rows = [
        ('são "x".y', -1.5, 2.0),
        ("", 0.0, 0.0),
        ("a", None, 1.0),
        ("b", math.inf, 1.0),
    ]
    path = tmp_path / "cache"
    caches.write_coordinate_objects(
        make_df(spark, "city_coordinates", rows), str(path), 1
    )
    objects = [json.loads(content) for content in read_part_files(path)]
    assert len(objects) > 1
    assert {
        city: coords for entries in objects for city, coords in entries.items()
    } == {
        'são "x".y': {"lat": -1.5, "lon": 2.0},
        "": {"lat": 0.0, "lon": 0.0},
        "a": None,
        "b": None,
    }
    assert sorted(collect_rows(caches.read_coordinate_objects(spark, str(path)))) == [
        ("", 0.0, 0.0, True),
        ("a", None, None, False),
        ("b", None, None, False),
        ('são "x".y', -1.5, 2.0, True),
    ]


def test_malformed_coordinate_file_raises(spark, tmp_path):
    (tmp_path / "cache.json").write_text('{"a": {"lat": 1, "lon"')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        caches.read_coordinate_objects(spark, str(tmp_path)).collect()


def test_missing_caches_read_as_empty(spark, tmp_path):
    path = str(tmp_path / "nothing")
    assert caches.read_coordinate_objects(spark, path).isEmpty()
    assert caches.read_weather_files(spark, path).isEmpty()
    assert caches.coordinate_cache(spark, path).read().isEmpty()
    assert caches.weather_store(spark, path).read().isEmpty()


def test_per_city_weather_import_is_idempotent(spark, tmp_path):
    (tmp_path / "files").mkdir()
    for city in ("a", "b"):
        row = {
            "date": date(2018, 1, 1),
            "customer_city": city,
            **dict.fromkeys(DAILY_READINGS, 3),
        }
        pq.write_table(
            pa.Table.from_pylist([row]), tmp_path / "files" / f"{city}.parquet"
        )
    weather_df = caches.read_weather_files(spark, str(tmp_path / "files"))
    store = caches.weather_store(spark, tmp_path / "store")
    assert [caches.import_weather(store, weather_df) for _ in range(2)] == [2, 0]
    labels_df = store.read().select("weather_desc", "weather_category", "source")
    assert collect_rows(labels_df) == [("Nublado", "Chuva leve", "open_meteo")] * 2


def test_ingestion_quarantines_malformed_records_with_raw_text(spark, tmp_path):
    texts = ["o1,4.0", "o2", 'o3,"4', "o4,4,extra", "", None]
    header = "order_id,review_score"
    rows = [(n, "drop.csv", "reviews", header, text) for n, text in enumerate(texts)]
    reports = []
    for _ in range(2):
        records_df = make_df(spark, "csv_records", rows * 2)
        ingest_records(
            records_df, "reviews", tmp_path, lambda _, metrics: reports.append(metrics)
        )

    accepted_df, quarantined_df = read_ingested(spark, "reviews", tmp_path)
    assert sorted(collect_rows(accepted_df)) == [
        (0, "o1", 4, None),
        (1, "o2", None, None),
    ]
    assert sorted(collect_rows(quarantined_df)) == [
        (n, "drop.csv", texts[n]) for n in range(2, 6)
    ]
    assert reports == [{"accepted": 2, "quarantined": 4}] * 2
