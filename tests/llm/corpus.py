"""Small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import make_arrow_table, make_df

DOCUMENTS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}
BENCHMARK = {"item_id": "bigint", "text": "string"}
# Column names used by the operators, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row_key serial size count key weight score kept digest locator fingerprint language pii "
    "token_ids position epoch rank host part columns file"
).split()


def generate_random_text(seed, num_words: int, alphabet: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(num_words)
    )


# Nulls in every column, blank and very long texts, ties, duplicate IDs and duplicate rows.
EDGE_CASE_DOCUMENTS = [
    (1, None, "xx", "a"),
    (2, "", "xx", "a"),
    (3, " \t\r\n\x0b\x0c", None, None),
    (4, "One", "xx", "b"),
    (5, "one  TWO\nthree", "xx", "b"),
    (6, "one TWO three", "yy", "é"),
    (7, "İstanbul ÉCOLE straße 🙂 a\x1cb \0", "yy", "B"),
    (8, generate_random_text(8, 30_000), "xx", "a"),
    (9, "é" * 3000 + " 12 ?!", "yy", None),
    (10, generate_random_text(10, 50), "xx", "b"),
    (10, generate_random_text(10, 50), "xx", "b"),
    (10, generate_random_text(11, 50), "xx", "b"),
    (None, generate_random_text(10, 50), "xx", "a"),
    (None, generate_random_text(12, 40), None, "a"),
    (-3, "12 + 34", "xx", "b"),
]


def documents(spark, rows, schema=DOCUMENTS):
    """Create a DataFrame from the rows, with an extra column for each conflicting name."""
    extra_columns = (f"'extra' as `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return make_df(spark, schema, rows).selectExpr("*", *extra_columns).coalesce(2)


def write_corpus(output_dir, **tables) -> str:
    """Write each (schema, rows) table to Parquet, adding the conflicting columns."""
    for name, (schema, rows) in tables.items():
        extended_schema = {
            **schema,
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string"),
        }
        pq.write_table(
            make_arrow_table(extended_schema, rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(
    sql: str, data_dir: str, *table_names: str, **arrow_tables: pa.Table
) -> pa.Table:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in arrow_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
