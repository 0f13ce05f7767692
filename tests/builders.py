"""Build small tables for tests."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from rainledger.sources.schemas import MONEY, TABLES, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}


def make_arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or dicts whose missing columns are null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    fields = [(name, ARROW_TYPES[type_name]) for name, type_name in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema, rows):
    """Create a DataFrame. ``schema`` is a schema mapping or the name of an input table."""
    schema = TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_table(path: Path, name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLES[name], rows), path)


def write_tables(folder: Path, rows_by_table) -> str:
    """Write every input table. Tables missing from ``rows_by_table`` are written empty."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_row_counts(df) -> Counter:
    return Counter(collect_rows(df))


def apply(spark, function, types, arguments) -> list:
    """Evaluate a column function and collect the results. Pass one tuple or scalar per row."""
    if isinstance(types, str):
        types, arguments = [types], [(value,) for value in arguments]
    schema = {f"argument_{index}": type_name for index, type_name in enumerate(types)}
    result_df = make_df(spark, schema, arguments).select(function(*map(col, schema)))
    return [value for (value,) in collect_rows(result_df)]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]
