"""Training corpus pipeline: language identification, deduplication, decontamination, source mixing and sharding.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.jobs import NUM_SHARDS, read_benchmark, read_documents
from tallyhouse.llm.language_id import filter_by_language_score, train_language_model
from tallyhouse.llm.mixing import round_robin_weights, mix
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.sources.storage import materialize_with_cleanup


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and keep texts whose top language has probability above 0.5.

    Filtering ignores a row's own label, which may be null. Texts that are null, contain no letters or match no
    language are dropped. If no row is labelled, the result is empty. Duplicate rows are preserved.
    """
    return filter_by_language_score(docs, train_language_model(docs, Vocabulary.load()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles).

    Null and blank texts never match and are kept. Rows with a null id are dropped; the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark.

    Null and empty texts count as clean. Null ids are dropped and rows are deduplicated by id before the check.
    """
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match round-robin source weights of 1, 2 and 3, with the input word count as the budget.

    A document appears at most three times, and one per source may be truncated to meet the budget exactly.
    A null source sorts last. Rows with a null id or no words are dropped, and duplicate ids count once.
    """
    return mix(docs, round_robin_weights(docs))


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all rows, including duplicates and nulls, to 24 byte-balanced shards. Adds `size`, `slot` and `shard`."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sharded training corpus, materializing each stage's output to shared storage for the next to read."""

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)
