"""Corpus jobs with production settings. Each reads `documents.parquet` in `data_dir` and reports on every document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.llm.corpus import deduplicate_by_id
from tallyhouse.llm.decontamination import measure_contamination
from tallyhouse.llm.jaccard_join import similarity_classes
from tallyhouse.llm.language_id import train_language_model, with_language
from tallyhouse.llm.lm_scoring import context_tree_scores, unigram_scores
from tallyhouse.llm.mixing import round_robin_weights, plan_mix
from tallyhouse.llm.personal_data import BASE_RULES, DISCOVERED_KIND, find_personal_data
from tallyhouse.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tallyhouse.llm.sharding import write_shards
from tallyhouse.llm.token_counts import with_token_counts
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.sources.storage import generate_unique_path

NUM_SHARDS = 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not leak into training data: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def _fold_expr(num_folds: int) -> str:
    return f"crc32(string(doc_id)) % {num_folds}"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap, the matched items, and whether the overlap reaches 5%."""
    report = measure_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document.

    Also reports the number of words removed, their source documents, and whether the document shares any passage,
    including as the source.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(documents, find_repeated_passages(documents))


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Count each document's words and subword tokens, tokenizing greedily with a public multilingual vocabulary."""
    with_counts = with_token_counts(
        read_documents(spark, data_dir), Vocabulary.load(vocabulary_file)
    )
    return with_counts.select("doc_id", "n_words", "n_tokens")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: span counts by kind, a digest of the rule-based spans, and a list of all spans."""
    documents = deduplicate_by_id(read_documents(spark, data_dir))
    kinds_expr = f"array({', '.join(map(literal, [*BASE_RULES, DISCOVERED_KIND]))})"
    entry_expr = f"struct(start, array_position({kinds_expr}, kind) AS rank, concat_ws(':', kind, start, `end`) AS label)"

    def format_spans(condition: str) -> str:
        return f"array_join(sort_array(collect_list({entry_expr}) FILTER (WHERE {condition})).label, ',')"

    spans = documents.select("doc_id").join(
        find_personal_data(documents), "doc_id", "left"
    )
    return spans.groupBy("doc_id").agg(
        *named_columns(
            **{f"n_{kind}": f"count_if(kind = '{kind}')" for kind in BASE_RULES},
            base_sha256=f"sha2({format_spans(f'kind <> {literal(DISCOVERED_KIND)}')}, 256)",
            spans=format_spans("kind IS NOT NULL"),
            n_discovered=f"count_if(kind = '{DISCOVERED_KIND}')",
        )
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as 24 shards of near-equal byte size and return each record's location and checksum."""
    written_records = write_shards(
        read_documents(spark, data_dir),
        out_dir or generate_unique_path(spark, "shards"),
        NUM_SHARDS,
    )
    return written_records.selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def document_languages(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Predict each document's language, holding 25% of the documents out of training for evaluation."""
    documents = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", f"{_fold_expr(4)} = 2 AS held_out"
    )
    model = train_language_model(
        documents.where("NOT held_out"), Vocabulary.load(vocabulary_file)
    )
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's log10 probability with context-tree weighting and a unigram baseline, using a 10% holdout."""
    documents = read_documents(spark, data_dir)
    held_out = f"{_fold_expr(10)} = 0"
    baseline = unigram_scores(documents, f"NOT {held_out}").withColumnRenamed(
        "score", "base_score"
    )
    return baseline.join(
        context_tree_scores(documents, f"NOT {held_out}"), "doc_id"
    ).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on 3-word shingles."""
    return similarity_classes(read_documents(spark, data_dir), width=3, threshold=0.9)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample per document, with round-robin source weights of 1, 2, 3 and at most three epochs."""
    documents = deduplicate_by_id(read_documents(spark, data_dir))
    return plan_mix(documents, round_robin_weights(documents))
