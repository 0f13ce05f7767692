"""Test CSV record splitting against a character-by-character reference parser.

All malformed files are synthetic.
"""

import random
import re
from collections import Counter

import pytest

from rainledger.plans.ingest import ingest_files
from rainledger.sources.csv_files import read_csv_files
from rainledger.sources.csv_sources import CsvTables, read_csv_table
from tests.builders import collect_row_counts, collect_rows
from tests.traffic import task_traffic


def find_record_end(text: str, start: int) -> tuple[int, int] | None:
    """Return the end offset and field count of the record at ``start``, or None if malformed."""
    state, field_count = "start", 1
    for offset in range(start, len(text)):
        character = text[offset]
        if state == "quoted":
            state = "closed" if character == '"' else state
        elif character in "\r\n":
            return offset, field_count
        elif character == ",":
            state, field_count = "start", field_count + 1
        elif character == '"' and state != "plain":
            state = "quoted"
        elif state == "closed":
            return None
        else:
            state = "plain"
    return None if state == "quoted" else (len(text), field_count)


def parse_records(text: str) -> list[tuple[int, bool, str]]:
    """Return ``(line_number, rejected, record_text)`` for each record after the header."""
    lines = list(re.finditer(r"([^\r\n]*)(?:\r\n|\r|\n|\Z)", text))
    end, column_count = find_record_end(text, 0)
    records = []
    for line_number, line in enumerate(lines, 1):
        if line[1] and line.start() > end:
            end, field_count = find_record_end(text, line.start()) or (
                line.end(1),
                column_count + 1,
            )
            records.append(
                (line_number, field_count > column_count, text[line.start() : end])
            )
    return records


@pytest.mark.parametrize("split_size", ["257", "128m"])
def test_records_match_reference_parser(spark, tmp_path, configure, split_size):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_size,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng, expected = random.Random(0), Counter()
    for file_index in range(8):
        tokens = ['"', '""', '"\n', ",", ',"', "a", "é", "\n", "\r", "\r\n"]
        text = "a,b,c\r\n" + "".join(
            rng.choices(tokens, [rng.random() ** 2 for _ in tokens], k=900)
        )
        (tmp_path / f"{file_index}").write_text(text, "utf-8-sig", newline="")
        expected.update((str(file_index), *record) for record in parse_records(text))
    records_df = read_csv_files(spark, str(tmp_path)).records
    actual_df = records_df.selectExpr(
        "right(file_name, 1)", "line_number", "rejected", "record_text"
    )
    assert collect_row_counts(actual_df) == expected


@pytest.mark.parametrize(
    "body",
    ['1,\n\n,\n"",x\n', "1,2\n1,2,\n", '1,"x\n,\n\ny"\n2,\n', '1,"x\n"\n2,"y\n"\n'],
    ids=["clean", "too wide", "multi-line", "ambiguous"],
)
def test_isolated_edge_cases_match_reference_parser(spark, tmp_path, body):
    (tmp_path / "file").write_text(f"a,b\n{body}", newline="")
    records_df = read_csv_files(spark, str(tmp_path)).records
    actual_df = records_df.select("line_number", "rejected", "record_text")
    assert sorted(collect_rows(actual_df)) == parse_records(f"a,b\n{body}")


@pytest.mark.parametrize("split_size", ["16", "128m"])
def test_quarantines_malformed_records_and_reads_valid_ones(
    spark, tmp_path, configure, split_size
):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    text = 'order_id,order_status\r\no1,delivered\no2,"lost\no3,delivered\r\no4,delivered\ro5,a,b\n'
    (tmp_path / "shop_orders.csv").write_text(text, newline="")
    sources = CsvTables(spark, tmp_path)
    orders_df = sources["shop_orders"].select("order_id", "order_status")
    assert sorted(collect_rows(orders_df)) == [
        (order_id, "delivered") for order_id in ("o1", "o3", "o4")
    ]
    assert sorted(collect_rows(sources.rejected().drop("file_name"))) == [
        (3, 'o2,"lost'),
        (6, "o5,a,b"),
    ]


def test_malformed_record_raises_without_quarantine(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,"open\n2,fine\n')
    with pytest.raises(ValueError, match="notes.csv has a broken record on line 2"):
        read_csv_table(spark, str(tmp_path), {"id": "bigint"})


def test_ingest_files_maps_fields_to_headers_and_counts_records(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "a").write_text('id,note,id\n1,"x\ny",2\n3\n4,"z"z\n')
    (landing_dir / "b").write_text("only,a,header")
    accepted_df, quarantined_df, counts_df = ingest_files(
        spark, str(landing_dir), str(tmp_path / "out")
    )
    assert sorted(collect_rows(accepted_df.select("line_number", "fields"))) == [
        (2, [("id", "1"), ("note", "x\ny")]),
        (4, [("id", "3"), ("note", None)]),
    ]
    assert collect_rows(quarantined_df.drop("file_name")) == [(5, '4,"z"z')]
    assert [row[1:] for row in sorted(collect_rows(counts_df))] == [(2, 1), (0, 0)]


def test_reads_headers_without_shuffling_data_rows(spark, tmp_path, as_if_large):
    (tmp_path / "file").write_text(
        "id,note\n" + "".join(f"{n},x\n" for n in range(2_000))
    )
    with task_traffic(spark) as metrics:
        assert collect_rows(
            read_csv_files(spark, str(tmp_path)).headers.select("names")
        ) == [(["id", "note"],)]
    assert metrics["rows_shuffled"] < 20


def test_reads_well_formed_files_without_materializing(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    (tmp_path / "a").write_text(
        "id,note\n" + "".join(f'{n},"x,y"\n' for n in range(2_000))
    )
    (tmp_path / "b").write_text(
        'note,id\r,-1\r\n\n"",-2\nnote', "utf-8-sig", newline=""
    )
    with task_traffic(spark) as metrics:
        actual = collect_row_counts(
            read_csv_table(spark, str(tmp_path), {"id": "bigint", "note": "string"}, ())
        )
    edge_case_rows = [(-1, None), (-2, ""), (None, "note")]
    assert actual == Counter([*((n, "x,y") for n in range(2_000)), *edge_case_rows])
    assert metrics["rows_written"] < 20


def test_keeps_record_identical_to_header(spark, tmp_path):
    (tmp_path / "file").write_text("id,note\n1,x\nid,note\n")
    df = read_csv_table(spark, str(tmp_path), {"id": "string", "note": "string"})
    assert sorted(collect_rows(df)) == [("1", "x"), ("id", "note")]
