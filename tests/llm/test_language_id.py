"""Test the lattice against brute-force segmentation, and the language classifier on held-out documents."""

import base64
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.language_id import (
    filter_by_language_score,
    train_language_model,
    with_language,
)
from tallyhouse.llm.lattice import MIN_PROBABILITY, Lattice, Trie
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.sources.storage import create_small_df
from tests.llm.texts import index_by_doc_id, read_rows, create_documents_df

TINY_VOCABULARY = Vocabulary(
    [b" a", b"ab", b"ba", b"aba", b" ab", b"bbb", "é".encode()]
)


def enumerate_segmentations(remaining):
    if not remaining:
        return [[]]
    prefix_ids = [
        piece_id
        for piece_id, piece in enumerate(TINY_VOCABULARY.pieces)
        if remaining.startswith(piece)
    ]
    return [
        [piece_id, *tail]
        for piece_id in prefix_ids
        for tail in enumerate_segmentations(
            remaining[len(TINY_VOCABULARY.pieces[piece_id]) :]
        )
    ]


def test_lattice_likelihoods_and_counts_match_brute_force():
    words = [b"a", b"ababab", b"bbbba", "aéb".encode(), b"z"]
    word_counts = np.array([3, 1, 2, 5, 1])
    probabilities = (
        np.random.default_rng(0).dirichlet(np.ones(len(TINY_VOCABULARY.pieces)), 2).T
    )
    likelihoods = []
    expected_counts = np.zeros(len(TINY_VOCABULARY.pieces))
    for word, count in zip(words, word_counts, strict=True):
        segmentations = enumerate_segmentations(b" " + word)
        weights = np.array(
            [probabilities[segmentation].prod(axis=0) for segmentation in segmentations]
        )
        likelihoods.append(weights.sum(axis=0))
        for segmentation, weight in zip(
            segmentations, weights[:, 0] / weights[:, 0].sum(), strict=True
        ):
            np.add.at(expected_counts, segmentation, count * weight)
    lattice = Lattice(Trie(TINY_VOCABULARY), pa.array(words))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities[:, 0], word_counts) == pytest.approx(
        expected_counts
    )


@pytest.mark.parametrize("probability", [MIN_PROBABILITY, 1.0])
def test_long_word_does_not_underflow_or_overflow(probability):
    lattice = Lattice(Trie(TINY_VOCABULARY), pa.array([b"z" * 99_999]))
    (log_likelihood,) = lattice.log_likelihoods(
        np.full((len(TINY_VOCABULARY.pieces), 1), probability)
    )
    assert log_likelihood == pytest.approx(100_000 * math.log(probability), abs=1e-6)


def test_predicts_language_of_held_out_documents(spark, small_dir):
    predictions = index_by_doc_id(jobs.document_languages(spark, small_dir))
    documents = read_rows(small_dir)
    held_out = [
        row for row in documents if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.99
    )
    assert len(predictions) == len(documents) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_rejects_texts_without_letters_or_below_min_score(spark, vocabulary):
    sentences = {
        "en": "the weather is nice and the children are playing",
        "ru": "погода хорошая и дети играют",
    }
    rows = [
        (0, text, lang)
        for lang, text in {
            **sentences,
            "zh": "天气很好孩子们在玩",
            None: "zzz",
            "xx": None,
        }.items()
    ]
    model = train_language_model(
        create_small_df(spark, rows, "doc_id bigint, text string, lang string"),
        vocabulary,
    )
    documents = create_documents_df(
        spark, ["The children", "дети", "孩子们", None, "", "12 + 3 😀", "q"]
    )
    predictions = with_language(documents, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions[:6]] == [
        "en",
        "ru",
        "zh",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in predictions[3:6]] == [0, 0, 0]
    assert set(index_by_doc_id(filter_by_language_score(documents, model))) - {6} == {
        0,
        1,
        2,
    }
    assert filter_by_language_score(documents, model, least_score=1.1).isEmpty()


def test_filter_rejects_unknown_scripts_and_noise_but_keeps_held_out_prose(
    spark, small_dir, vocabulary
):
    documents = jobs.read_documents(spark, small_dir)
    model = train_language_model(documents.where("doc_id % 2 = 0"), vocabulary)
    # Sentences in scripts absent from the sample data, plus synthetic noise.
    out_of_distribution = [
        "погода хорошая и дети играют",
        "天气很好孩子们在玩",
        "ο καιρός είναι καλός",
        "მზიანი ამინდია",
    ]
    out_of_distribution.append(
        base64.b64encode(random.Random(0).randbytes(300)).decode()
    )
    predictions = with_language(
        create_documents_df(spark, out_of_distribution), model
    ).collect()
    assert all(
        row.lang_pred in model.languages and row.score < 0.01 for row in predictions
    )
    held_out_df = documents.where("doc_id % 2 = 1 AND n_chars >= 200")
    assert filter_by_language_score(held_out_df, model).count() == held_out_df.count()


def test_model_trained_on_one_sentence_per_language_generalizes_to_unseen_words(
    spark, vocabulary
):
    rows = [
        (0, "the weather is nice and the children are playing", "en"),
        (1, "погода хорошая и дети играют", "ru"),
    ]
    model = train_language_model(
        create_small_df(spark, rows, "doc_id bigint, text string, lang string"),
        vocabulary,
    )
    assert model.probabilities.sum(axis=0) == pytest.approx(1)
    documents = create_documents_df(
        spark,
        [
            "the old harbour is quiet and most boats are gone",
            "дети читают книги и играют дома",
        ],
    )
    assert filter_by_language_score(documents, model).count() == 2
