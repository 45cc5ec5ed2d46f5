"""Test the longest-match tokenizer against naive greedy matching and a WordPiece tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tallyhouse.llm import jobs
from tallyhouse.llm.token_counts import LongestMatchTokenizer, with_token_counts
from tallyhouse.llm.vocabulary import Vocabulary
from tests.llm.texts import EDGE_CASE_TEXTS, read_rows, split_words, create_documents_df


def count_greedy_tokens(word, pieces):
    remaining, count = b" " + word.encode(), 0
    while remaining:
        match_length = max(
            length
            for length in range(1, min(len(remaining), 80) + 1)
            if remaining[:length] in pieces
        )
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(" abc", max_size=6), max_size=25), st.text("abc", max_size=30))
def test_token_count_matches_greedy_reference(pieces, word):
    vocabulary = Vocabulary(piece.encode() for piece in pieces)
    assert LongestMatchTokenizer(vocabulary).count(
        word.encode()
    ) == count_greedy_tokens(word, set(vocabulary.pieces))


def test_counts_all_words_and_tokens_in_edge_case_texts(
    spark, vocabulary, like_a_cluster
):
    texts = [*EDGE_CASE_TEXTS, "unbelievable" * 300]
    pieces = set(vocabulary.pieces)
    words_by_doc = [split_words(text, fold_case=False) for text in texts]
    counts_df = (
        with_token_counts(create_documents_df(spark, texts), vocabulary)
        .orderBy("doc_id")
        .select("n_words", "n_tokens")
    )
    assert counts_df.collect() == [
        (len(words), sum(count_greedy_tokens(word, pieces) for word in words))
        for words in words_by_doc
    ]


def test_job_matches_wordpiece_tokenizer(spark, tiny_dir, vocabulary):
    piece_to_id = {
        piece.decode("latin-1"): piece_id
        for piece_id, piece in enumerate(vocabulary.pieces)
    }
    model = WordPiece(
        piece_to_id, continuing_subword_prefix="", max_input_chars_per_word=10_000
    )

    def count_tokens(text):
        return sum(
            len(model.tokenize(" " + word.encode().decode("latin-1")))
            for word in split_words(text, False)
        )

    expected = {row["doc_id"]: count_tokens(row["text"]) for row in read_rows(tiny_dir)}
    assert (
        dict(jobs.token_counts(spark, tiny_dir).select("doc_id", "n_tokens").collect())
        == expected
    )
