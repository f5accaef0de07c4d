"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from friperie.llm.decontamination import find_benchmark_matches, drop_contaminated
from friperie.llm.mixing import mixture, tempered_weights
from friperie.llm.near_duplicates import find_duplicate_groups, drop_near_duplicates
from friperie.llm.queries import SHARDS, toxicity_model
from friperie.llm.sharding import assign_shards, write_shards
from friperie.llm.tables import read_corpus_table
from friperie.llm.toxicity import drop_toxic
from friperie.session import build_session
from friperie.sources.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the model trained on the labels in `sf_dir`.

    Documents with null or empty text are kept.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest document ID.

    All documents with null or empty text are kept.
    """
    return drop_near_duplicates(docs, find_duplicate_groups(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Documents with null or empty text are kept.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_matches(docs, benchmark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources and downsample them to their target weights.

    Null is treated as a separate source.
    """
    return mixture(docs, tempered_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to each row. Slots preserve the stored order of the mixture."""
    return assign_shards(docs, SHARDS, keep_order=True)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output to shared storage.

    Every stage accepts empty input and passes extra columns through.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data), arguments.output)
