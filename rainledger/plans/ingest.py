"""Ingest landed CSV records or files into accepted and quarantine tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    map_from_arrays,
    transform,
    when,
    zeroifnull,
)

from rainledger.plans.progress import ProgressCallback, log_progress
from rainledger.sources.csv_files import field_named, read_csv_files
from rainledger.sources.csv_records import DATASET_SCHEMAS, parse_records
from rainledger.sources.schemas import Schema, to_ddl
from rainledger.sources.scratch import materialize, scratch_folder
from rainledger.sources.versions import Versions

ACCEPTED, QUARANTINED = "accepted", "quarantined"
QUARANTINE_SCHEMA = {"file_name": "string", "record_text": "string"}


class IngestedRecords(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


class IngestedFiles(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame
    counts: DataFrame


def ingest_records(
    records: DataFrame,
    dataset: str,
    output_dir: str,
    progress: ProgressCallback = log_progress,
) -> IngestedRecords:
    """Parse the records of one dataset and publish them as a new version of ``output_dir``.

    The ``outcome=accepted`` and ``outcome=quarantined`` partitions are written in a single pass.
    Each dataset needs its own output directory.
    """
    spark = records.sparkSession
    is_rejected = col("rejected")
    observation = Observation()
    parsed = parse_records(records, dataset).observe(
        observation,
        count_if(~is_rejected).alias(ACCEPTED),
        count_if(is_rejected).alias(QUARANTINED),
    )
    classified = parsed.withColumn(
        "outcome", when(is_rejected, QUARANTINED).otherwise(ACCEPTED)
    )

    versions = Versions(spark, output_dir)
    version_dir = versions.draft()
    classified.drop("rejected").write.parquet(
        version_dir.path, mode="append", partitionBy="outcome"
    )
    versions.publish(version_dir, dataset)
    progress(f"{dataset} ingested", observation.get)
    return read_ingested(spark, dataset, output_dir)


def read_ingested(
    spark: SparkSession, dataset: str, output_dir: str
) -> IngestedRecords:
    """Read the accepted and quarantined records from the latest published version."""
    path = Versions(spark, output_dir).latest()

    def read_partition(outcome: str, schema: Schema) -> DataFrame:
        schema_ddl = to_ddl({"record_id": "bigint", **schema, "outcome": "string"})
        df = spark.read.schema(schema_ddl).parquet(path)
        return df.where(col("outcome") == outcome).drop("outcome")

    return IngestedRecords(
        accepted=read_partition(ACCEPTED, DATASET_SCHEMAS[dataset]),
        quarantined=read_partition(QUARANTINED, QUARANTINE_SCHEMA),
    )


def ingest_files(
    spark: SparkSession,
    path: str,
    output_dir: str,
    progress: ProgressCallback = log_progress,
) -> IngestedFiles:
    """Parse CSV files of any schema and publish their records as a new version of ``output_dir``.

    Every record keeps its ``file_name``, ``line_number`` and ``record_text``. Accepted records
    also have ``fields``, a map keyed by header name. ``counts`` contains the number of accepted
    and quarantined records per file.
    """
    versions = Versions(spark, output_dir)
    version_dir = versions.draft()
    field_names = array_distinct("names")
    outcome = col("outcome")
    with scratch_folder(spark, "ingest") as scratch:
        headers, records = read_csv_files(spark, path, scratch)
        classified = records.select(
            *("file_name", "line_number", "record_text"),
            map_from_arrays(field_names, transform(field_names, field_named)).alias(
                "fields"
            ),
            when(col("rejected"), QUARANTINED).otherwise(ACCEPTED).alias("outcome"),
        )
        classified.write.parquet((version_dir / "records").path, partitionBy="outcome")
        written = spark.read.schema(classified.schema).parquet(
            (version_dir / "records").path
        )
        per_file = written.unionByName(headers, allowMissingColumns=True).groupBy(
            "file_name"
        )
        counts = per_file.agg(
            *(count_if(outcome == o).alias(o) for o in (ACCEPTED, QUARANTINED))
        )
        counts = materialize(counts, (version_dir / "counts").path)

    versions.publish(version_dir, "files")
    totals = (zeroifnull(F.sum(name)).alias(name) for name in (ACCEPTED, QUARANTINED))
    progress(
        "files ingested",
        counts.agg(count("*").alias("files"), *totals).first().asDict(),
    )
    return IngestedFiles(
        written.where(outcome == ACCEPTED).drop("outcome"),
        written.where(outcome == QUARANTINED).drop("outcome", "fields"),
        counts,
    )
