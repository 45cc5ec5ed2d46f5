"""Test source targets against an iterative reference allocation, and the mixed output against its plan."""

import random
from collections import Counter

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.mixing import round_robin_weights, mix, plan_mix
from tallyhouse.sources.storage import create_small_df
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    generate_words,
    read_rows,
    split_words,
)

WEIGHT_SCHEMA = "source string, weight double"


def reference_allocation(sizes, weights, budget, max_epochs):
    fixed_targets = {source: 0 for source in sizes if not weights.get(source)}
    while active_sources := [source for source in sizes if source not in fixed_targets]:
        words_per_weight = (budget - sum(fixed_targets.values())) / sum(
            weights[source] for source in active_sources
        )
        capped_sources = [
            source
            for source in active_sources
            if words_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return fixed_targets | {
                source: words_per_weight * weights[source] for source in active_sources
            }
        fixed_targets |= {
            source: max_epochs * sizes[source] for source in capped_sources
        }
    return fixed_targets


def assert_meets_targets(plan, documents, weights, scale=1.0, max_epochs=3):
    sizes, sampled_sizes = Counter(), Counter()
    for document in documents:
        sizes[document["source"]] += len(split_words(document["text"]))
    targets = reference_allocation(sizes, weights, scale * sizes.total(), max_epochs)
    assert len(plan) == len(documents)
    for document in documents:
        row, source = plan[document["doc_id"]], document["source"]
        assert (row.size, row.source_size) == (
            len(split_words(document["text"])),
            sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        epochs = int(row.target + 0.5) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, max_epochs) * row.size
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "", None], [60, 20, 10, 1, 3, 6], k=400
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(" \n".join(generate_words(rng, rng.randrange(40))) for _ in sources),
    ]
    rows = [
        (doc_id, texts[doc_id], None, source, len(texts[doc_id] or ""))
        for doc_id, source in enumerate(sources)
    ]
    return create_small_df(
        spark, [*rows, (400, "", None, "wordless", 0)], DOCUMENT_SCHEMA
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(documents):
    expected = {"": 1, "B": 2, "a": 3, "hot": 1, "wordless": 2, "é": 3, None: 1}
    assert dict(round_robin_weights(documents).collect()) == expected


@pytest.mark.parametrize(("scale", "max_epochs"), [(1.0, 3), (0.2, 1), (9.0, 2)])
def test_plan_meets_each_source_target(
    spark, documents, like_a_cluster, scale, max_epochs
):
    weights = {
        "hot": 1.0,
        "B": 0.7,
        "é": 3.0,
        "": 0.0,
        None: 2.5,
        "wordless": 1.0,
        "absent": 5.0,
    }
    plan_df = plan_mix(
        documents,
        create_small_df(spark, weights.items(), WEIGHT_SCHEMA),
        scale,
        max_epochs,
    )
    assert_meets_targets(
        index_by_doc_id(plan_df), documents.collect(), weights, scale, max_epochs
    )


def test_mix_matches_plan_and_plan_is_deterministic(documents):
    plan_df = plan_mix(documents, round_robin_weights(documents))
    assert index_by_doc_id(plan_df) == index_by_doc_id(
        plan_mix(documents.repartition(5), round_robin_weights(documents))
    )
    mixed_df = mix(documents, round_robin_weights(documents))
    originals = index_by_doc_id(documents)
    word_counts = Counter()
    truncated_counts = Counter()
    assert mixed_df.dtypes == documents.dtypes
    for row in mixed_df.collect():
        assert originals[row.doc_id].text.startswith(row.text) and row.n_chars == len(
            row.text
        )
        word_counts[row.doc_id] += len(split_words(row.text))
        truncated_counts[row.source] += row != originals[row.doc_id]
    assert word_counts == {
        doc_id: row.taken
        for doc_id, row in index_by_doc_id(plan_df).items()
        if row.taken
    }
    assert max(truncated_counts.values()) == 1


def test_truncates_long_text_to_word_budget(spark):
    documents = create_small_df(
        spark,
        [(1, "word " * 200_000, "s")],
        "doc_id bigint, text string, source string",
    )
    (row,) = mix(documents, round_robin_weights(documents), scale=0.75).collect()
    assert row.text == " ".join(["word"] * 150_000)


def test_job_meets_source_targets(spark, small_dir):
    documents = read_rows(small_dir)
    weights = {
        source: 1 + rank % 3
        for rank, source in enumerate(sorted({row["source"] for row in documents}))
    }
    assert_meets_targets(
        index_by_doc_id(jobs.source_mix(spark, small_dir)), documents, weights
    )
