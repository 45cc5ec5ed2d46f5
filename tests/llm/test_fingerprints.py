"""Tests for winnowing fingerprints against a rolling-hash reference that scans every window."""

import random

import pytest

from tallyhouse.llm.fingerprints import (
    format_fingerprint,
    fingerprint_similarity,
    winnow,
    with_fingerprints,
)
from tallyhouse.sources.storage import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_words,
    split_words,
    create_documents_df,
)
from tests.support import evaluate


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_winnowing(word_hashes, k, window):
    padded, kgram_hashes, rolling_hash = (
        word_hashes + [0] * (k - len(word_hashes)),
        [],
        0,
    )
    for position, incoming in enumerate(padded if word_hashes else []):
        outgoing = padded[position - k] << k if position >= k else 0
        rolling_hash = to_signed_int64(rolling_hash << 1 ^ outgoing ^ incoming)
        kgram_hashes += [rolling_hash] * (position >= k - 1)
    windows = [
        range(len(kgram_hashes))[start : start + window]
        for start in range(max(len(kgram_hashes) - window, 0) + 1)
    ]
    selected = {
        min(positions, key=lambda position: (kgram_hashes[position], -position))
        for positions in windows
        if positions
    }
    return [(position, kgram_hashes[position]) for position in sorted(selected)]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (2, 3), (3, 7)])
def test_fingerprints_match_reference_winnowing(spark, k, window):
    rng = random.Random(k)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_words(rng, length, vocab_size))
            for length in range(1, 60, 3)
            for vocab_size in (2, 500)
        ),
    ]
    words = sorted(
        {word for text in texts for word in split_words((text or "").lower())}
    )
    hash_by_word = dict(zip(words, evaluate(spark, "xxhash64(x)", words), strict=True))
    expected = [
        reference_winnowing(
            [hash_by_word[w] for w in split_words((text or "").lower())], k, window
        )
        for text in texts
    ]
    actual = (
        with_fingerprints(create_documents_df(spark, texts), k, window)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint for row in actual] == expected


def test_locates_twelve_word_overlaps_and_ignores_four_word_overlaps(spark):
    rng, rows = random.Random(0), []
    for overlap_length in [12, 4] * 100:
        overlap = generate_words(rng, overlap_length)
        rows.append(
            (
                overlap_length,
                " ".join([*generate_words(rng, 20), "a", *overlap, "a"]),
                " ".join(["b", *overlap, "b", *generate_words(rng, 30)]),
            )
        )
    pairs = create_small_df(spark, rows, "shared int, a string, b string").selectExpr(
        "shared", winnow("a"), winnow("b")
    )
    for overlap_length, left, right in pairs.collect():
        offsets = {
            a.position - b.position for a in left for b in right if a.hash == b.hash
        }
        assert offsets == ({20} if overlap_length == 12 else set())


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(0)
    words = generate_words(rng, 3000)
    other_words = generate_words(rng, 3000)
    pairs = [
        (words, words),
        (words, words[:2000] + other_words[:1000]),
        (words, other_words),
        ([], []),
        ([], words),
    ]
    texts = create_small_df(
        spark,
        [(" ".join(a), "\n".join(b).upper()) for a, b in pairs],
        "a string, b string",
    )
    fingerprints = texts.selectExpr(f"{winnow('a')} AS a", f"{winnow('b')} AS b")
    result = fingerprints.selectExpr(
        fingerprint_similarity("a", "b"),
        f"{format_fingerprint('a')} = {format_fingerprint('b')}",
    ).collect()
    assert result == [
        (1, True),
        (pytest.approx(0.5, abs=0.03), False),
        (0, False),
        (1, True),
        (0, False),
    ]
