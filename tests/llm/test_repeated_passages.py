"""Test compact windows and repeated passage detection against a brute-force scan of all windows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs, passage_checks, passage_search
from tallyhouse.llm.compact_windows import build_compact_windows
from tallyhouse.llm.passage_candidates import PassageRule
from tallyhouse.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    apply_random_edits,
    generate_words,
    read_rows,
    shingle_set,
    split_words,
    create_documents_df,
)


def find_exact_duplicate_words(texts, window_size):
    """Return (doc_id, position) for each word in a window that also occurs in a document with a lower ID."""
    first_doc_ids, duplicate_positions = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                duplicate_positions.update(
                    (doc_id, position) for position in range(start, start + window_size)
                )
    return duplicate_positions


def find_near_duplicate_words(texts, rule):
    """Return (doc_id, position) for each word in a near-duplicate window under `rule`, scanning all earlier documents."""
    earlier_docs, duplicate_positions = [], set()
    for doc_id, words in enumerate(texts):
        windows = [
            words[start : start + rule.min_words]
            for start in range(len(words) - rule.min_words + 1)
        ]
        shingle_sets = [shingle_set(window, rule.width) for window in windows]
        for start, (window, shingles) in enumerate(
            zip(windows, shingle_sets, strict=True)
        ):
            boundary_shingles = {
                tuple(window[: rule.width]),
                tuple(window[-rule.width :]),
            }
            candidates = (
                candidate
                for source_shingles, source_windows in earlier_docs
                if boundary_shingles <= source_shingles
                for candidate in source_windows
            )
            if any(
                len(shingles & candidate) / len(shingles | candidate) >= rule.threshold
                for candidate in candidates
            ):
                duplicate_positions.update(
                    (doc_id, position)
                    for position in range(start, start + rule.min_words)
                )
        earlier_docs.append((shingle_set(words, rule.width), shingle_sets))
    return duplicate_positions


def copies_after_excerpts(rng):
    """Yield synthetic groups of two excerpts, the full passage, and a copy with one word deliberately changed."""
    for _ in range(30):
        passage = generate_words(rng, 60)
        yield [*passage[:45], *generate_words(rng, 5)]
        yield [*generate_words(rng, 5), *passage[15:]]
        yield passage
        yield [*passage[:30], "changed", *passage[31:]]


def edited_copies(rng):
    """Yield groups of copies of a synthetic passage, each copy with up to two random edits."""
    for _ in range(5):
        passage = generate_words(rng, 70)
        yield from (apply_random_edits(rng, passage, 2) for _ in range(30))


def get_word_positions(spans):
    return {
        (span.doc_id, position)
        for span in spans
        for position in range(span.start, span.end)
    }


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_compact_windows_cover_each_subsequence_once_with_its_min_hash(
    sequences, window_size
):
    hashes = np.array(
        [value for sequence in sequences for value in sequence], np.uint64
    )
    offsets = np.cumsum([0, *map(len, sequences)])
    windows = zip(
        *build_compact_windows(hashes, offsets[:-1], offsets[1:], window_size),
        strict=True,
    )
    covered = sorted(
        (start, min_hash)
        for min_hash, first, last in windows
        for start in range(first, last + 1)
    )
    starts = [
        start
        for low, high in zip(offsets, offsets[1:], strict=False)
        for start in range(low, high - window_size + 1)
    ]
    assert covered == [
        (start, hashes[start : start + window_size].min()) for start in starts
    ]


@pytest.mark.parametrize("threshold", [1.0, 0.7])
def test_finds_all_exact_duplicates_without_false_positives(
    spark, like_a_cluster, monkeypatch, threshold
):
    # Build texts from a few shared phrases, so the first document with a shingle rarely contains the whole window.
    monkeypatch.setattr(passage_checks, "_WORDS_PER_TASK", 200)
    rng = random.Random(2)
    rule = PassageRule(min_words=16, width=2, threshold=threshold)
    phrases = [generate_words(rng, rng.randint(3, 12)) for _ in range(12)]
    synthetic_texts = [
        " ".join(word for phrase in rng.choices(phrases, k=7) for word in phrase)
        for _ in range(60)
    ]
    texts = dict(
        enumerate([*synthetic_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], start=-5)
    )
    spans = find_repeated_passages(create_documents_df(spark, texts), rule).collect()
    assert find_exact_duplicate_words(texts, 16) <= get_word_positions(spans)

    def get_window_shingles(doc_id, start=0, end=None):
        words = split_words(texts[doc_id])[start:end]
        return [
            shingle_set(words[offset : offset + 16], 2)
            for offset in range(len(words) - 15)
        ]

    for span in spans:
        assert span.source_id < span.doc_id and span.end - span.start >= 16
        source_windows = get_window_shingles(span.source_id)
        for shingles in get_window_shingles(span.doc_id, span.start, span.end):
            assert (
                max(
                    len(shingles & candidate) / len(shingles | candidate)
                    for candidate in source_windows
                )
                >= threshold
            )


def test_finds_duplicate_when_earliest_documents_share_only_shingles(spark):
    # The first texts repeat a few words, which keeps the min-hashes close together but prevents any exact window match.
    passage = [f"w{i}" for i in range(50)]
    partial_matches = [
        [*passage[:split_at], "and", "then", *passage[split_at - 4 :]]
        for split_at in (10, 25, 40)
    ]
    texts = [*partial_matches, passage, ["before", *passage, "after"]]
    spans_df = find_repeated_passages(
        create_documents_df(spark, map(" ".join, texts)), PassageRule(threshold=1.0)
    )
    assert spans_df.collect() == [(4, 1, 51, 3)]


@pytest.mark.parametrize("groups", [copies_after_excerpts, edited_copies])
def test_finds_near_duplicates_regardless_of_where_signatures_first_occur(
    spark, groups
):
    texts = list(groups(random.Random(4)))
    actual = get_word_positions(
        find_repeated_passages(
            create_documents_df(spark, map(" ".join, texts))
        ).collect()
    )
    expected = find_near_duplicate_words(texts, PassageRule())
    assert actual <= expected
    # LSH banding detects a window at the threshold with 95% probability, and most words fall in several windows.
    assert len(actual) >= 0.98 * len(expected)


def test_finds_all_sources_across_tiles_and_search_waves(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(passage_search, "_WORDS_PER_BLOCK", 400)
    monkeypatch.setattr(passage_search, "_WAVE_GROWTH", 3)
    # With this many single-hash bands, all similar windows share a signature.
    rng = random.Random(5)
    rule = PassageRule(bands=12, hashes_per_band=1)
    texts = [*edited_copies(rng), *copies_after_excerpts(rng)]
    texts += rng.sample(texts, 20)
    spans = find_repeated_passages(
        create_documents_df(spark, map(" ".join, texts)), rule
    ).collect()
    assert get_word_positions(spans) == find_near_duplicate_words(texts, rule)
    for span in spans:
        pair = [texts[span.source_id], texts[span.doc_id][span.start : span.end]]
        assert (
            span.source_id < span.doc_id
            and len(find_near_duplicate_words(pair, rule)) == span.end - span.start
        )


def test_finds_near_duplicate_when_source_repeats_passage_prefix(spark):
    rng = random.Random(6)
    passage = generate_words(rng, 60)
    source = [*passage[:20], *generate_words(rng, 10), *passage]
    texts = [source, source, [*passage[:30], "changed", *passage[31:]]]
    spans_df = find_repeated_passages(
        create_documents_df(spark, map(" ".join, texts)),
        PassageRule(bands=12, hashes_per_band=1),
    )
    assert get_word_positions(spans_df.where("doc_id = 2").collect()) == {
        (2, position) for position in range(60)
    }


def test_removes_near_duplicates_and_keeps_short_or_dissimilar_passages(spark):
    rng = random.Random(3)
    passage = generate_words(rng, 120)
    prefix = generate_words(rng, 10)
    suffix = generate_words(rng, 10)
    texts = [
        passage,
        [*prefix, *passage[:40], "changed", *passage[41:80], *suffix],
        [*generate_words(rng, 30), *passage[:49], *generate_words(rng, 30)],
        [word if position % 12 else "changed" for position, word in enumerate(passage)],
        [*passage[40:70], *passage[71:110]],
        2 * generate_words(rng, 60),
    ]
    documents = create_documents_df(
        spark, (" " + "\n".join(words).upper() for words in texts)
    )
    deduplicated = index_by_doc_id(
        remove_repeated_passages(documents, find_repeated_passages(documents))
    )
    assert [deduplicated[doc_id].n_removed for doc_id in range(6)] == [
        0,
        80,
        0,
        0,
        69,
        0,
    ]
    assert deduplicated[1].text == " " + "\n".join(prefix + suffix).upper()


def test_job_removes_all_exact_duplicates_with_bounded_extra_removal(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir)}
    result = index_by_doc_id(jobs.deduplicated_texts(spark, small_dir))
    exact_duplicates = find_exact_duplicate_words(texts, 50)
    assert not find_exact_duplicate_words(
        {doc_id: row.text for doc_id, row in result.items()}, 50
    )
    assert (
        len(exact_duplicates)
        <= sum(row.n_removed for row in result.values())
        < 1.3 * len(exact_duplicates)
    )
    for doc_id, row in result.items():
        assert (
            len(split_words(texts[doc_id])) - len(split_words(row.text))
            == row.n_removed
        )
        assert row.n_removed or row.text == texts[doc_id]
        assert all(result[source_id].shares_passage for source_id in row.source_ids)
