"""Score texts with language models trained on the corpus itself: context-tree weighting and a unigram baseline.

Both models split texts into events (n-grams or tokens), count each event across the corpus, assign it a cost,
and sum the costs per document. The models grow with the corpus, so they are kept as DataFrames. Only a bounded
number of the most frequent events is shipped to the tasks. The rest are joined, so the join has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.llm import context_tree
from tallyhouse.llm.batches import Columns, TokenizedTexts, map_slices, segment_sums
from tallyhouse.llm.corpus import texts_by_id
from tallyhouse.sources.storage import materialize_with_cleanup, materialize

# Maps a batch of texts to a flat array of event keys and each text's offset into that array.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_END_OF_TEXT = 0


def context_tree_scores(
    documents: DataFrame,
    learn_from: str = "true",
    depth: int = 4,
    frequent: int = 1 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `bits_per_byte` and `score` (log10 probability of the full text) per document.

    The model mixes contexts of 0 to `depth` bytes and is trained on the documents matching the SQL predicate
    `learn_from`. To train on one corpus and score another, union them first. At most `frequent` code lengths
    are shipped to the tasks; this limit does not affect the result.

    The end of a text is encoded as one extra byte, so null and empty texts also get a finite score. Without
    training data, every byte costs 8 bits. IDs are handled as in `deduplicate_by_id`, other columns are ignored,
    and empty input returns no rows.
    """
    if depth not in context_tree.DEPTHS:
        raise ValueError(
            f"depth must be from {context_tree.DEPTHS[0]} to {context_tree.DEPTHS[-1]}"
        )

    def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return context_tree.extract_ngrams(texts, depth)

    def compute_scores() -> DataFrame:
        texts = _flag_training_texts(documents, learn_from)
        model = materialize(
            context_tree.with_code_lengths(
                materialize(_count_events(texts, extract_events)), depth
            )
        )
        return _sum_per_document(
            texts, extract_events, model, ["bits"], frequent
        ).selectExpr(
            "doc_id",
            "events - 1 AS n_bytes",
            "bits / events AS bits_per_byte",
            f"-bits * {literal(math.log10(2))} AS score",
        )

    return materialize_with_cleanup(documents.sparkSession, compute_scores)


def unigram_scores(
    documents: DataFrame,
    learn_from: str = "true",
    smoothing: float = 0.1,
    frequent: int = 1 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and the baseline unigram log10 `score` per document.

    Tokens are the ASCII-lowercased words, identified by 64-bit hashes, plus one end-of-text token. `smoothing` is
    added to every count, including that of a single unknown token. Otherwise behaves like `context_tree_scores`.
    """

    def compute_scores() -> DataFrame:
        texts = _flag_training_texts(documents, learn_from)
        counts = materialize(_count_events(texts, _tokenize))
        train_tokens, vocab_size = counts.agg(
            *named_columns(
                tokens="coalesce(sum(learnt), 0)", kinds="count_if(learnt > 0)"
            )
        ).first()
        probability = f"(learnt + {literal(float(smoothing))}) / {literal(float(train_tokens + smoothing * (vocab_size + 1)))}"
        model = counts.selectExpr(
            "key",
            "seen",
            f"log10({probability}) AS score",
            "if(learnt > 0, 1D, 0D) AS known",
        )
        return _sum_per_document(
            texts, _tokenize, model, ["score", "known"], frequent
        ).selectExpr(
            "doc_id",
            "events AS n_tokens",
            "bigint(known) AS n_known",
            f"{train_tokens}L AS train_tokens",
            "score",
        )

    return materialize_with_cleanup(documents.sparkSession, compute_scores)


def _flag_training_texts(documents: DataFrame, learn_from: str) -> DataFrame:
    return texts_by_id(documents, f"coalesce({learn_from}, false) AS teaches")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_OF_TEXT)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _count_events(texts: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Count the occurrences of each event `key` in all texts (`seen`) and in the training texts (`learnt`)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        events, offsets = extract_events(batch["text"])
        keys, counts = np.unique(events, return_counts=True)
        is_held_out = np.repeat(
            ~batch["teaches"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        held_out_counts = np.bincount(
            np.searchsorted(keys, np.sort(events[is_held_out])), minlength=len(keys)
        )
        return {"key": keys, "seen": counts, "learnt": counts - held_out_counts}

    partial_counts = map_slices(texts, count_batch, "key long, seen long, learnt long")
    return partial_counts.groupBy("key").agg(
        *named_columns(seen="sum(seen)", learnt="sum(learnt)")
    )


def _find_frequency_threshold(model: DataFrame, max_events: int) -> int:
    """Return the smallest power of two such that at most `max_events` events occur at least that often."""
    histogram = (
        model.groupBy(*named_columns(octave="length(bin(seen))")).count().collect()
    )
    num_events = 0
    for bit_length, count in sorted(histogram, reverse=True):
        num_events += count
        if num_events > max_events:
            return 1 << bit_length
    return 1


def _sum_per_document(
    texts: DataFrame,
    extract_events: EventExtractor,
    model: DataFrame,
    value_columns: Sequence[str],
    frequent: int,
) -> DataFrame:
    """Count each document's `events` and sum the model's `value_columns` over them."""
    threshold = _find_frequency_threshold(model, frequent)
    frequent_model = (
        model.where(f"seen >= {threshold}").select("key", *value_columns).toArrow()
    )
    frequent_keys = pd.Index(frequent_model["key"].to_numpy())
    # Missing keys get index -1, which selects the appended 0.
    frequent_values = {
        name: np.append(frequent_model[name].to_numpy(), 0) for name in value_columns
    }

    def sum_frequent_events(batch: pa.RecordBatch) -> Columns:
        events, offsets = extract_events(batch["text"])
        indices = frequent_keys.get_indexer(events)
        misses = np.flatnonzero(indices < 0)
        return {
            "doc_id": batch["doc_id"],
            "events": np.diff(offsets),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(misses, offsets).astype(np.int32), events[misses]
            ),
            **{
                name: segment_sums(column[indices], offsets)
                for name, column in frequent_values.items()
            },
        }

    schema = ", ".join(
        [
            "doc_id long, events long, rare array<long>",
            *(f"{name} double" for name in value_columns),
        ]
    )
    partial_sums = materialize(
        map_slices(texts.select("doc_id", "text"), sum_frequent_events, schema)
    )
    rare_model = model.where(f"seen < {threshold}")
    rare_events = partial_sums.selectExpr(
        "doc_id", "0L AS events", "explode(rare) AS key"
    ).join(rare_model, "key")
    columns = ["events", *value_columns]
    combined = partial_sums.select("doc_id", *columns).unionByName(
        rare_events.select("doc_id", *columns)
    )
    return combined.groupBy("doc_id").agg(
        *named_columns(**{name: f"sum({name})" for name in columns})
    )
