"""Tests for phrase search and contamination detection against a brute-force scan."""

import random

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import (
    build_index,
    measure_contamination,
    measure_contamination_from_index,
    decontaminate,
    find_phrases,
    write_index,
)
from tallyhouse.operators import skew
from tallyhouse.sources.storage import materialize, create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    generate_words,
    run_reference_query,
    create_documents_df,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    ("slop", "broadcast_bytes"), [(0, skew.BROADCAST_BYTES), (2, -1)]
)
def test_phrase_and_proximity_search_match_brute_force(
    spark, monkeypatch, slop, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(slop)
    texts = [generate_words(rng, rng.randrange(60), vocabulary=5) for _ in range(30)]
    phrases = [
        generate_words(rng, length, vocabulary=6)
        for length in (0, 1, 2, 3, 4, 5)
        for _ in range(4)
    ]
    corpus = [word for words in texts for word in words]

    def matches_at(words, phrase, start):
        anchor = min(
            range(len(phrase)), key=lambda offset: corpus.count(phrase[offset])
        )
        windows = [
            words[max(start + offset - slop, 0) : max(start + offset + slop + 1, 0)]
            for offset in range(len(phrase))
        ]
        anchor_matches = (
            0 <= start + anchor < len(words) and words[start + anchor] == phrase[anchor]
        )
        return anchor_matches and all(
            term in window for term, window in zip(phrase, windows, strict=True)
        )

    expected = [
        (phrase_id, doc_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start in range(-5, len(words))
        if phrase and matches_at(words, phrase, start)
    ]
    index = materialize(build_index(create_documents_df(spark, map(" ".join, texts))))
    actual = find_phrases(
        index,
        create_small_df(
            spark, enumerate(phrases), "phrase_id int, terms array<string>"
        ),
        slop,
    )
    assert sorted(actual.collect()) == expected


def test_matched_word_ratio_determines_contamination(spark):
    rng = random.Random(1)
    item = generate_words(rng, 20)
    filler = [f"f{i}" for i in range(300)]
    items = [
        (10, " ".join(item)),
        (10, " ".join(item)),
        (9, "Short, item!"),
        (None, "no id"),
        (8, None),
        (7, "?!"),
    ]
    texts = [
        "; ".join(item).upper(),
        " ".join(item[:12]),
        " ".join(filler[:247] + item[3:16]),
        " ".join(filler[:248] + item[3:16]),
        " ".join([*item[:13], "SHORT-item"]),
        "it has no id",
        None,
    ]
    documents = create_documents_df(spark, texts)
    benchmark = create_small_df(spark, items, ITEM_SCHEMA)
    assert sorted(measure_contamination(documents, benchmark).collect()) == [
        (0, 20, 20, [10], True),
        (1, 12, 0, [], False),
        (2, 260, 13, [10], True),
        (3, 261, 13, [10], False),
        (4, 15, 15, [9, 10], True),
        (5, 4, 2, [], True),
        (6, 0, 0, [], False),
    ]
    assert sorted(index_by_doc_id(decontaminate(documents, benchmark))) == [1, 3, 6]


def test_empty_benchmark_reports_no_contamination(spark):
    report = measure_contamination(
        create_documents_df(spark, EDGE_CASE_TEXTS),
        create_small_df(spark, [], ITEM_SCHEMA),
    )
    assert [row[1:] for row in sorted(report.collect())] == [
        (n, 0, [], False) for n in (0, 0, 0, 1, 2, 3, 4, 3, 0, 70)
    ]


def test_job_matches_reference_query(spark, small_dir):
    assert_same_rows(
        jobs.benchmark_contamination(spark, small_dir),
        run_reference_query("benchmark_contamination", small_dir),
    )


def test_measures_contamination_from_stored_index_without_documents(
    spark, tiny_dir, tmp_path
):
    write_index(jobs.read_documents(spark, tiny_dir), f"{tmp_path}/index")
    (postings,) = map(pq.read_table, tmp_path.glob("index/*.parquet"))
    assert postings == postings.sort_by(
        [(name, "ascending") for name in ("term", "doc_id", "position")]
    )
    report = measure_contamination_from_index(
        spark.read.parquet(f"{tmp_path}/index"), jobs.read_benchmark(spark, tiny_dir)
    )
    columns = ["doc_id", "n_words", "n_hit", "contaminated"]
    assert_same_rows(
        report.select(columns),
        run_reference_query("benchmark_contamination", tiny_dir).select(columns),
    )
