"""From raw documents to a training order: identify, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last only filter ``documents``. The first stage drops null texts and texts without
letters, and the second drops duplicate rows. Every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rainledger.llm.decontamination import drop_contaminated
from rainledger.llm.exact_dedup import drop_exact_duplicates
from rainledger.llm.language_id import filter_by_language
from rainledger.llm.queries import fit_language_id_model, mix_by_curriculum
from rainledger.llm.rows import stored
from rainledger.llm.simhash import drop_near_duplicates
from rainledger.session import build_session
from rainledger.sources.tables import ParquetTables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no confident language prediction."""
    return filter_by_language(docs, fit_language_id_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, ParquetTables(spark, sf_dir)["benchmark"])


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, with its ``epoch``, sorted by ``position``."""
    return mix_by_curriculum(docs).training_set(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", order_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing intermediate results as Parquet."""
    docs = ParquetTables(spark, sf_dir)["documents"]
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the training order"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
