"""Parse CSV files into records in parallel, with the same rules regardless of file size.

LF, CR and CRLF each end a line, and a file's first line is its header. Records follow RFC 4180
and can span lines inside quoted fields; a quote within an unquoted field is literal, and empty
lines between records are skipped. If a quoted field is unterminated, or its closing quote is not
directly followed by a comma or a line ending, only the record's first line is rejected and
parsing resumes on the next. A record with more fields than its header is rejected entirely.

Spark's CSV reader either reads a file with quoted line breaks in a single task or misparses it.
This module classifies each line independently and groups only the lines of multiline records.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    expr,
    first,
    get,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from rainledger.functions.parsing import csv_fields, parse_csv_header
from rainledger.operators.joins import unsalted_lookup_join
from rainledger.sources.folders import Folder
from rainledger.sources.scratch import create_app_scratch_folder, materialize

_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_OPEN_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
# Parser state at the end of a line: record complete, inside a quoted field, or malformed quoting.
_WHOLE, _OPEN, _BROKEN = range(3)

# Identifies an input split, the part of a file that one task reads.
_SPLIT_KEY = ["file_name", "split_start"]
_LINE_KEY = ["file_name", "line_number"]


class CsvFiles(NamedTuple):
    """Parsed CSV headers and records.

    ``headers`` has the ``file_name`` and column ``names`` of each non-empty file. ``records`` has
    those columns plus the starting ``line_number``, the raw ``record_text``, a ``rejected`` flag
    and, for accepted records, the parsed ``fields``. Empty unquoted fields are null.
    """

    headers: DataFrame
    records: DataFrame


def read_csv_files(
    spark: SparkSession, path: str, scratch: Folder | None = None
) -> CsvFiles:
    """Read a CSV file or folder. The result is valid as long as ``scratch`` exists."""
    scratch = scratch or create_app_scratch_folder(spark, "csv")
    can_open = col("alone") == _OPEN
    can_close = col("continued") == _WHOLE
    # Materialize because a second scan could use different split boundaries and change the row IDs.
    lines, (has_open_quotes, has_ambiguous_lines) = _materialize_with_checks(
        _read_lines(spark, path).drop("text"),
        scratch / "lines",
        can_open,
        can_open & can_close,
    )
    lines = lines.withColumn(
        "text", coalesce("quoted_text", array_join("fields", ",", ""))
    )
    splits, (may_reject,) = _materialize_with_checks(
        _summarize_splits(lines), scratch / "splits", ~_is_well_formed_split()
    )
    lines_with_offsets = unsalted_lookup_join(lines, splits, _SPLIT_KEY, "inner")
    records = lines_with_offsets.withColumn("line_number", col("serial") + col("shift"))
    records = records.where(col("line_number") > 1)
    # Leave multiline merging and validation out of the plan when no rows need them.
    if has_open_quotes:
        span_lines = materialize(
            _find_multiline_record_lines(records, has_ambiguous_lines),
            (scratch / "spans").path,
        )
        records = _merge_multiline_records(records, span_lines)
    is_valid = (
        (col("alone") == _WHOLE) & _fits_header("width") if may_reject else lit(True)
    )
    return CsvFiles(
        splits.where(col("split_start") == 0).select("file_name", "names"),
        records.where("not is_blank").select(
            *_LINE_KEY,
            "names",
            col("text").alias("record_text"),
            (~is_valid).alias("rejected"),
            when(is_valid, col("fields")).alias("fields"),
        ),
    )


def read_csv_fields(
    spark: SparkSession, path: str, key: str, scratch: Folder | None = None
) -> CsvFiles:
    """Read CSV like :func:`read_csv_files`, but accepted records may have a null ``line_number``.

    Numbering lines requires materializing them. That step is skipped if every line is a
    well-formed record and only header lines contain the column name ``key``, so headers can be
    identified by their text. The result then scans the source files directly, and they must not
    change while it is in use. If most lines in every split contain quotes, the lines are still
    materialized, because quoted fields are expensive to reparse.
    """
    scratch = scratch or create_app_scratch_folder(spark, "csv")
    lines = _read_lines(spark, path)
    key_match_count = count_if(col("text").contains(key)).alias("mentions")
    splits = _summarize_splits(
        lines,
        key_match_count,
        (2 * F.count("quoted_text") <= F.count("*")).alias("plain"),
    )
    is_first = col("split_start") == 0
    header_is_unique = col("header").contains(key) & (
        col("mentions") == is_first.cast("long")
    )
    splits, (needs_line_numbers, has_mostly_unquoted_split) = _materialize_with_checks(
        splits,
        scratch / "headers",
        ~(_is_well_formed_split() & header_is_unique),
        col("plain"),
    )
    if needs_line_numbers or not has_mostly_unquoted_split:
        return read_csv_files(spark, path, scratch)
    headers = splits.where(is_first).select("file_name", "header", "names")
    records = unsalted_lookup_join(lines, headers, ["file_name"], "inner")
    return CsvFiles(
        headers.drop("header"),
        records.where("not is_blank and text != header").select(
            "file_name",
            lit(None).cast("long").alias("line_number"),
            "names",
            col("text").alias("record_text"),
            lit(False).alias("rejected"),
            "fields",
        ),
    )


def field_named(name: str | Column) -> Column:
    """Return a record's value for the first column called ``name``, or null if there is none."""
    return get("fields", (array_position("names", name) - 1).cast("int"))


def _materialize_with_checks(
    df: DataFrame, folder: Folder, *conditions: Column
) -> tuple[DataFrame, list[bool]]:
    """Materialize ``df`` and, in the same pass, check whether any row matches each condition."""
    observation = Observation()
    counts = {
        f"met_{index}": count_if(condition)
        for index, condition in enumerate(conditions)
    }
    observed = df.observe(
        observation, *(count.alias(name) for name, count in counts.items())
    )
    materialized = materialize(observed, folder.path, compact=True)
    return materialized, [bool(observation.get[name]) for name in counts]


def _fits_header(field_count_column: str) -> Column:
    return (col(field_count_column) <= array_size("names")).eqNullSafe(True)


def _is_well_formed_split() -> Column:
    """Check that every line in a split is a complete record with no more fields than its header."""
    return col("all_whole") & _fits_header("widest")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line with its fields, line ending and end-of-line parser states.

    ``alone`` is the state if the line starts a record, and ``continued`` is the state if it starts
    inside a quoted field. ``text`` need not be stored: lines with quotes keep it in
    ``quoted_text``, and the rest can be rebuilt from ``fields``.
    """

    def classify_line(line: Column) -> Column:
        incomplete_state = when(line.rlike(_OPEN_RECORD_PATTERN), _OPEN).otherwise(
            _BROKEN
        )
        return when(line.rlike(_COMPLETE_RECORD_PATTERN), _WHOLE).otherwise(
            incomplete_state
        )

    text = col("text")
    has_quote = col("text").contains('"')
    continuation_text = concat(lit('"'), text)
    last_part_index = array_size("parts") - when(col("crlf"), 2).otherwise(1)
    return (
        spark.read.text(path, lineSep="\n")
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").endswith("\r").alias("crlf"),
            split("value", "\r").alias("parts"),
        )
        .withColumn("last", last_part_index)
        .select(*_SPLIT_KEY, "crlf", "last", posexplode("parts").alias("part", "text"))
        .where(col("part") <= col("last"))
        .transform(_with_fields)
        .select(
            *_SPLIT_KEY,
            monotonically_increasing_id().alias("serial"),
            *("text", "fields", "width", "is_blank"),
            when(has_quote, text).alias("quoted_text"),
            expr(r"if(part < last, '\r', if(crlf, '\r\n', '\n'))").alias("ending"),
            when(has_quote, classify_line(text)).otherwise(_WHOLE).alias("alone"),
            when(has_quote, classify_line(continuation_text))
            .otherwise(_OPEN)
            .alias("continued"),
        )
    )


def _with_fields(records: DataFrame) -> DataFrame:
    parsed = records.withColumn("fields", csv_fields(col("text"), blank_as_null=True))
    return parsed.withColumns(
        {"width": array_size("fields"), "is_blank": col("text") == ""}
    )


def _summarize_splits(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate lines into one row per input split.

    Each row includes its file's ``header`` and column ``names``, and ``shift``, the offset that
    converts ``serial`` row IDs to line numbers.
    """
    running_window = Window.partitionBy("file_name").orderBy("split_start")
    # Including collect_set makes Spark use hash-based aggregation instead of sorting the lines.
    split_stats = lines.groupBy(*_SPLIT_KEY).agg(
        (array_max(collect_set("alone")) == _WHOLE).alias("all_whole"),
        F.max("width").alias("widest"),
        first(min_by("text", "serial")).over(running_window).alias("header"),
        (F.sum(F.count("*")).over(running_window) - F.max("serial")).alias("shift"),
        *extra_aggs,
    )
    return split_stats.withColumn("names", parse_csv_header(col("header")))


def _find_multiline_record_lines(
    lines: DataFrame, has_ambiguous_lines: bool
) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line``.

    A record extends from its opening line to the next line that does not end inside a quoted
    field, provided that line closes it correctly. If several lines could open the record, the
    earliest is used. A line is ambiguous if it could both open a record and close one.
    """
    stop = when(col("continued") != _OPEN, struct("line_number", "continued"))
    boundaries = lines.where(
        (col("alone") == _OPEN) | (col("continued") != _OPEN)
    ).select(*_SPLIT_KEY, "line_number", "alone", stop.alias("stop"))
    line_window = Window.partitionBy(*_SPLIT_KEY).orderBy(desc("line_number"))
    split_window = Window.partitionBy("file_name").orderBy(desc("split_start"))
    frame = (Window.unboundedPreceding, -1)
    next_split_stops = boundaries.groupBy(*_SPLIT_KEY).agg(
        F.min(F.min("stop")).over(split_window.rowsBetween(*frame)).alias("after_split")
    )
    next_stop = coalesce(
        F.min("stop").over(line_window.rowsBetween(*frame)), "after_split"
    )
    spans = (
        boundaries.join(next_split_stops, _SPLIT_KEY)
        .withColumn("next_stop", next_stop)
        .where((col("alone") == _OPEN) & (col("next_stop.continued") == _WHOLE))
        .groupBy("file_name", col("next_stop.line_number").alias("last_line"))
        .agg(
            F.min("line_number").alias("opener"),
            F.min(when(col("stop").isNull(), col("line_number"))).alias("next_opener"),
            bool_or(col("stop.continued").eqNullSafe(_WHOLE)).alias("may_be_taken"),
        )
    )
    records = spans.where("not may_be_taken").withColumn("first_line", col("opener"))
    if has_ambiguous_lines:
        records = records.unionByName(
            _resolve_ambiguous_spans(spans), allowMissingColumns=True
        )
    line_numbers = explode(sequence("first_line", "last_line"))
    return records.select("file_name", "first_line", line_numbers.alias("line_number"))


def _resolve_ambiguous_spans(spans: DataFrame) -> DataFrame:
    """Resolve ``first_line`` for the rare spans whose opening line could also close a record.

    In a chain of such spans, every other span is a record until one has an alternative opening
    line. ``first_line`` is null for spans that are not records.
    """
    span_ends = spans.selectExpr("file_name", "last_line as opener", "true as chained")
    file_window = Window.partitionBy("file_name").orderBy("last_line")
    is_record = col("chained").isNull() | col("next_opener").isNotNull()
    continues_chain = lag("last_line").over(file_window).eqNullSafe(col("opener"))
    chain_start = F.max(when(col("restarts"), col("link"))).over(file_window)
    overlaps = col("chained") & ((col("link") - chain_start) % 2 == 0)
    return (
        spans.where("may_be_taken")
        .join(span_ends, ["file_name", "opener"], "left")
        .withColumn("link", row_number().over(file_window))
        .withColumn("restarts", ~continues_chain | lag(is_record).over(file_window))
        .withColumn(
            "first_line", when(overlaps, col("next_opener")).otherwise(col("opener"))
        )
    )


def _merge_multiline_records(lines: DataFrame, span_lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record into one row, passing other lines through."""
    tagged = unsalted_lookup_join(lines, span_lines, _LINE_KEY, "left")
    # Among a record's continuation lines, only the last ends outside a quoted field.
    is_last = (col("line_number") > col("first_line")) & (col("continued") == _WHOLE)
    raw_line = concat("text", when(is_last, "").otherwise(col("ending"))).alias("raw")
    merged = (
        tagged.where(col("first_line").isNotNull())
        .groupBy("file_name", col("first_line").alias("line_number"), "names")
        .agg(
            sort_array(collect_list(struct("line_number", raw_line)))["raw"].alias(
                "raws"
            )
        )
        .select(*_LINE_KEY, "names", array_join("raws", "").alias("text"))
        .withColumn("alone", lit(_WHOLE))
        .transform(_with_fields)
    )
    return (
        tagged.where(col("first_line").isNull()).select(*merged.columns).union(merged)
    )
