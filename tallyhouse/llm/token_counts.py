"""Count greedy WordPiece tokens with a linear-time longest-match automaton (Song et al., 2021).

Naive longest-match tokenization backtracks after every token. Here each trie node stores the number of tokens
emitted on a mismatch and a failure link to the node where matching resumes. Every byte is therefore read once,
and the tokens themselves are never materialized.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import Columns, TokenizedTexts, with_text_results
from tallyhouse.llm.vocabulary import WORD_START, Vocabulary


class LongestMatchTokenizer:
    """A vocabulary trie with failure links and failure pop counts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._edges = edges = vocabulary.edges
        self._failure = failure_links = [0] * len(vocabulary.piece_at)
        self._popped = pop_counts = [0] * len(vocabulary.piece_at)
        for edge, node in edges.items():
            if vocabulary.piece_at[node] >= 0:
                pop_counts[node] = 1
                continue
            parent, byte = divmod(edge, 256)
            fallback, pop_counts[node] = failure_links[parent], pop_counts[parent]
            while 256 * fallback + byte not in edges:
                fallback, pop_counts[node] = (
                    failure_links[fallback],
                    pop_counts[node] + pop_counts[fallback],
                )
            failure_links[node] = edges[256 * fallback + byte]

    def count(self, word: bytes) -> int:
        """Return the number of tokens in `word` under greedy longest-match-first tokenization."""
        get_child = self._edges.get
        failure_links = self._failure
        pop_counts = self._popped
        node = num_tokens = 0
        for byte in WORD_START + word:
            while (child := get_child(256 * node + byte)) is None:
                num_tokens += pop_counts[node]
                node = failure_links[node]
            node = child
        while node:
            num_tokens += pop_counts[node]
            node = failure_links[node]
        return num_tokens


def with_token_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_words` and `n_tokens` (the greedy WordPiece token count) without a shuffle.

    Text is split on ASCII whitespace, which adds no tokens, and case is preserved. Long words are not truncated.
    Both counts are 0 for null or blank text. Rows are processed independently, regardless of id. Existing columns
    with the output names are replaced, and all others are preserved.
    """
    tokenizer = LongestMatchTokenizer(vocabulary)

    def count_tokens(texts: pa.Array) -> Columns:
        words = TokenizedTexts.of(texts, fold_case=False)
        tokens_per_word = np.fromiter(
            map(tokenizer.count, words.distinct.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return {
            "n_words": np.diff(words.offsets),
            "n_tokens": words.total_per_text(tokens_per_word),
        }

    return with_text_results(documents, count_tokens, "n_words long, n_tokens long")
