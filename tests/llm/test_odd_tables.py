"""Test every operator and pipeline stage on nulls, long texts, duplicate rows, column name conflicts and empty input."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tallyhouse.llm import corpus
from tallyhouse.llm.corpus import deduplicate_by_id
from tallyhouse.llm.decontamination import measure_contamination
from tallyhouse.llm.fingerprints import with_fingerprints
from tallyhouse.llm.jaccard_join import similarity_classes
from tallyhouse.llm.language_id import train_language_model, with_language
from tallyhouse.llm.lm_scoring import context_tree_scores, unigram_scores
from tallyhouse.llm.mixing import round_robin_weights, plan_mix
from tallyhouse.llm.personal_data import find_personal_data, redact
from tallyhouse.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.token_counts import with_token_counts
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.operators.repeats import first_copies
from tallyhouse.sources.storage import materialize, create_small_df
from tests.llm.texts import DOCUMENT_SCHEMA

LONG_WORDS = 150_000
LONG_TEXT = " ".join(
    f"w{i}" if i < LONG_WORDS // 2 else "again" for i in range(LONG_WORDS)
)

# The email address is synthetic.
ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (4, LONG_TEXT, None, None, None),
    (5, "mail a@b.org", "en", "b", 12),
    (5, "mail a@b.org", "en", "b", 12),
    (6, "a tie", "en", "b", 5),
    (6, "the leaked item", "en", "b", 15),
    (None, "no id", "en", "b", 5),
    (None, None, None, None, None),
]
# Names that operators use for output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "size,Score,shard,slot,key,count,document,n_words,n_tokens,fingerprint,n_removed,taken,a.b c".split(
    ","
)
BYTE_VOCABULARY = Vocabulary([])


def create_benchmark_df(spark):
    return create_small_df(
        spark, [(1, "leaked item"), (None, None)], "item_id bigint, text string"
    )


# Name -> (operator, column expression to check, expected values sorted by doc_id and value).
OPERATORS = {
    "contamination": (
        lambda df: measure_contamination(df, create_benchmark_df(df.sparkSession)),
        "n_hit",
        [0, 0, 0, 0, 0, 2],
    ),
    "repeats": (
        lambda df: remove_repeated_passages(df, find_repeated_passages(df)),
        "n_removed",
        [0, 0, 0, LONG_WORDS, 0, 0],
    ),
    "tokens": (
        lambda df: with_token_counts(df, BYTE_VOCABULARY),
        "n_tokens",
        [0, 6, 0, 0, *[len(LONG_TEXT) + 1] * 2, 13, 13, 6, 16],
    ),
    "redaction": (
        lambda df: redact(df, find_personal_data(df)),
        "right(text, 7)",
        [None, "", "n again", "n again", "[email]", "ed item"],
    ),
    "fingerprints": (
        with_fingerprints,
        "least(size(fingerprint), 2)",
        [0, 1, 0, 0, 2, 2, 1, 1, 1, 1],
    ),
    "shards": (
        lambda df: assign_shards(df, 3),
        "size - 8",
        [0, 5, 0, 0, len(LONG_TEXT), len(LONG_TEXT), 12, 12, 5, 15],
    ),
    "languages": (
        lambda df: with_language(df, train_language_model(df, BYTE_VOCABULARY)),
        "lang_pred || int(score)",
        ["en1", "und0", "und0", "und0", *["en1"] * 6],
    ),
    "context_tree": (
        context_tree_scores,
        "n_bytes",
        [0, 0, len(LONG_TEXT), len(LONG_TEXT), 12, 15],
    ),
    "unigrams": (unigram_scores, "n_known - 1", [0, 0, LONG_WORDS, LONG_WORDS, 2, 3]),
    "classes": (similarity_classes, "component_id", [1, 2, 3, 3, 5, 6]),
    "mix": (
        lambda df: plan_mix(df, round_robin_weights(df)),
        "taken",
        [0, 0, 74_998, 224_993, 6, 9],
    ),
}
# Expected doc_ids in each stage's output.
EXPECTED_RETAINED_IDS = {
    "language_id": [None, 3, 4, 5, 5, 6, 6],
    "near_duplicates": [1, 2, 3, 5, 6],
    "decontamination": [1, 2, 3, 4, 5],
    "source_mix": [3, 4, 4, 5, 5, 5, 6, 6, 6],
    "sharding": [None, None, 1, 2, 3, 4, 5, 5, 6, 6],
}


@pytest.fixture(scope="module")
def odd(spark):
    return materialize(
        create_small_df(spark, ROWS, DOCUMENT_SCHEMA).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
        )
    )


@pytest.fixture(scope="module")
def outputs(spark, odd, tmp_path_factory):
    """Yield result futures for edge-case, empty and invalid UTF-8 inputs, run concurrently as query planning dominates."""
    data_dir = str(tmp_path_factory.mktemp("tables"))
    create_benchmark_df(spark).write.parquet(f"{data_dir}/benchmark.parquet")
    transforms = {
        name: lambda df, stage=stage: stage(spark, df, data_dir)
        for name, stage in STAGES
    }
    transforms |= {name: operator for name, (operator, *_) in OPERATORS.items()}
    # Synthetic texts containing 0xFF, which is never valid in UTF-8.
    invalid_utf8_df = odd.where("doc_id < 4").withColumn(
        "text", F.expr("repeat('a' || string(X'FF') || ' b@c.d 1 ', 30)")
    )
    inputs = {
        "odd": odd,
        "empty": materialize(odd.limit(0)),
        "garbled": materialize(invalid_utf8_df),
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            (name, input_name): pool.submit(
                lambda transform, df: materialize(transform(df)), transform, df
            )
            for input_name, df in inputs.items()
            for name, transform in transforms.items()
            if input_name != "garbled" or name in OPERATORS
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_expected_values(name, outputs):
    _, expression, expected = OPERATORS[name]
    result_df = (
        outputs[name, "odd"]
        .result()
        .selectExpr("doc_id", f"{expression} AS value")
        .orderBy("doc_id", "value")
    )
    assert [row.value for row in result_df.collect()] == expected


@pytest.mark.parametrize("name", EXPECTED_RETAINED_IDS)
def test_stage_retains_expected_rows_and_all_columns(name, outputs, odd):
    result_df = outputs[name, "odd"].result()
    assert [
        row.doc_id for row in result_df.select("doc_id").orderBy("doc_id").collect()
    ] == EXPECTED_RETAINED_IDS[name]
    assert result_df.columns == odd.columns
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMNS
        if name != "sharding" or column not in ("size", "shard", "slot")
    ]
    assert result_df.select(
        *(f"`{column}`" for column in passthrough_columns)
    ).distinct().collect() == [("own",) * len(passthrough_columns)]


@pytest.mark.parametrize("name", [*OPERATORS, *EXPECTED_RETAINED_IDS])
def test_empty_input_returns_no_rows_with_same_schema(name, outputs):
    result_df = outputs[name, "empty"].result()
    assert result_df.isEmpty()
    assert result_df.dtypes == outputs[name, "odd"].result().dtypes


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_does_not_drop_documents(name, outputs):
    assert outputs[name, "garbled"].result().count() == 3


def test_deduplication_breaks_ties_independently_of_row_order(spark):
    rows = [
        (1, "same", "a", {"k": 2}),
        (1, "same", "b", {"k": 1}),
        (1, None, "c", None),
        (2, "alone", None, None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        documents = create_small_df(
            spark,
            ordered_rows,
            "doc_id int, text string, source string, tags map<string, int>",
        )
        deduplicated_df = deduplicate_by_id(documents.withColumn("blank", F.lit(None)))
        assert deduplicated_df.orderBy("doc_id").collect() == [
            (*rows[1], None),
            (*rows[3], None),
        ]


def test_deduplication_shuffles_only_rows_with_duplicate_ids(spark, monkeypatch):
    shuffled_ids = []

    def first_copies_spy(df, *args):
        shuffled_ids.extend(df.select("doc_id").distinct().collect())
        return first_copies(df, *args)

    monkeypatch.setattr(corpus, "first_copies", first_copies_spy)
    deduplicated_df = deduplicate_by_id(
        spark.range(3000).selectExpr(
            "greatest(id, 1000) AS doc_id", "string(id) AS text"
        )
    )
    assert sorted(deduplicated_df.collect()) == [
        (1000, "999"),
        *((doc_id, str(doc_id)) for doc_id in range(1001, 3000)),
    ]
    assert shuffled_ids == [(1000,)]


def test_texts_are_not_shuffled_when_ids_are_unique(odd):
    def get_physical_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "Exchange" in get_physical_plan(deduplicate_by_id(odd))
    assert not re.search(
        "Exchange|Python|Arrow",
        get_physical_plan(
            with_fingerprints(deduplicate_by_id(odd.where("doc_id < 5")))
        ),
    )
    assert get_physical_plan(with_token_counts(odd, BYTE_VOCABULARY)).count("run(") == 1
