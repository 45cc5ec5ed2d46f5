"""Test context-tree weighting against its recursive definition, and the unigram baseline against SQL."""

import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.lm_scoring import context_tree_scores, unigram_scores
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    read_rows,
    split_words,
    run_reference_query,
    create_documents_df,
)
from tests.support import assert_same_rows


def extract_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of the text and its terminator."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (
                bits[:bit_index],
                data[offset - depth : offset][::-1],
                int(bits[bit_index]),
            )
            for bit_index in range(8)
        )


def weighted_block_probability(events, level, depth):
    """Return the weighted block probability of a node's (context, bit) events."""
    kt_estimate, bit_counts = Fraction(1), [0, 0]
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
    if level == depth or not events:
        return kt_estimate
    branches = {context[level] for context, _ in events}
    children = (
        [event for event in events if event[0][level] == byte] for byte in branches
    )
    return (
        kt_estimate
        + math.prod(
            weighted_block_probability(child, level + 1, depth) for child in children
        )
    ) / 2


@pytest.mark.parametrize(("depth", "frequent"), [(2, 0), (4, 10), (6, 1000)])
def test_code_lengths_match_recursive_definition(
    spark, like_a_cluster, depth, frequent
):
    texts = [
        "abab abc abab",
        "abc cab é",
        "",
        "ababab",
        None,
        "ab abz 😀",
        "abab abc abab",
    ]
    training_events = [
        event for text in texts[:4] for event in extract_bit_contexts(text, depth)
    ]

    def conditional_probability(prefix, context, bit):
        events = [event[1:] for event in training_events if event[0] == prefix]
        return weighted_block_probability(
            [*events, (context, bit)], 0, depth
        ) / weighted_block_probability(events, 0, depth)

    expected = [
        sum(
            math.log10(conditional_probability(*event))
            for event in extract_bit_contexts(text, depth)
        )
        for text in texts
    ]
    actual = (
        context_tree_scores(
            create_documents_df(spark, texts), "doc_id < 4", depth, frequent
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(expected)
    assert [row.n_bytes for row in actual] == [
        len((text or "").encode()) for text in texts
    ]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = context_tree_scores(
        create_documents_df(spark, EDGE_CASE_TEXTS), learn_from="NULL"
    ).collect()
    assert [row.bits_per_byte for row in scores] == pytest.approx(
        [8] * len(EDGE_CASE_TEXTS)
    )


def test_held_out_prose_has_fewer_bits_per_byte_than_shuffled_text(spark, tiny_dir):
    texts = [row["text"] for row in read_rows(tiny_dir) if len(row["text"]) > 300]
    shuffled = [
        "".join(random.Random(0).sample(text, len(text))) for text in texts[:20]
    ]
    scores = index_by_doc_id(
        context_tree_scores(
            create_documents_df(spark, [*shuffled, *texts]), "doc_id >= 40"
        )
    )
    assert all(
        scores[20 + i].bits_per_byte + 1 < scores[i].bits_per_byte for i in range(20)
    )


def test_unigram_scores_match_reference_when_rare_words_are_joined(
    spark, like_a_cluster
):
    texts = [*EDGE_CASE_TEXTS, "a a b x", "A c"]
    tokens_by_doc = [[*split_words(text), None] for text in texts]
    training_counts = Counter(
        token for tokens in tokens_by_doc[1::2] for token in tokens
    )
    smoothed_total = training_counts.total() + 0.1 * (len(training_counts) + 1)
    actual = (
        unigram_scores(create_documents_df(spark, texts), "doc_id % 2 = 1", frequent=2)
        .orderBy("doc_id")
        .collect()
    )
    for row, tokens in zip(actual, tokens_by_doc, strict=True):
        assert row[1:4] == (
            len(tokens),
            sum(token in training_counts for token in tokens),
            training_counts.total(),
        )
        assert row.score == pytest.approx(
            sum(
                math.log10((training_counts[token] + 0.1) / smoothed_total)
                for token in tokens
            )
        )


def test_job_matches_unigram_baseline_query(spark, small_dir):
    doc_ids = [row["doc_id"] for row in read_rows(small_dir)]
    training = pa.table(
        {
            "doc_id": doc_ids,
            "teaches": [
                zlib.crc32(str(doc_id).encode()) % 10 != 0 for doc_id in doc_ids
            ],
        }
    )
    scores_df = jobs.language_model_scores(spark, small_dir)
    expected = run_reference_query("unigram_baseline", small_dir, training=training)
    assert_same_rows(scores_df.select(expected.column_names), expected)
    assert_same_rows(
        scores_df.where("score < 0").selectExpr("doc_id", "NOT held_out AS teaches"),
        training,
    )
