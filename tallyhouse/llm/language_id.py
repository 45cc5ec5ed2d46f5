"""Language identification with unigram models over a fixed public vocabulary, marginalised over segmentations.

Each language is modelled as a probability distribution over subword pieces. A text's likelihood sums over all
segmentations of its words, so no language is scored on a segmentation that favours another. The probabilities
are fitted by expectation-maximisation (EM); the vocabulary stays fixed.

Texts are also scored by an unknown-language model that only favours pieces unseen in training. It scores highest
on unknown scripts and random characters, in which case the closest known language gets zero confidence.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.batches import (
    Columns,
    TokenizedTexts,
    map_slices,
    with_text_results,
)
from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    fold_case,
    regex_matches,
    packed,
    unpack_documents,
)
from tallyhouse.llm.lattice import MIN_PROBABILITY, Lattice, Trie
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.sources.storage import materialize, scratch_space, create_small_df

UNDETERMINED = "und"
# The model is sent to every task, at 8 bytes per piece per language, so training rejects more labels than this.
MAX_LANGUAGES = 512

# Interpolation weight of the mean over all languages, so that one foreign word cannot dominate a text's score.
_BACKOFF_WEIGHT = 0.01
# Minimum expected count for a piece to be considered seen. The unknown-language model gives a seen piece at most
# `_UNKNOWN_LANGUAGE_SHARE` of its highest probability in any language.
_MIN_EXPECTED_COUNT = 0.1
_UNKNOWN_LANGUAGE_SHARE = 0.1
# Maximum number of (word, language) pairs scored at once.
_LATTICE_CELLS = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """A piece-by-language probability matrix, plus the unknown-language model's piece probabilities (`stranger`)."""

    trie: Trie
    languages: tuple[str, ...]
    probabilities: np.ndarray
    stranger: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its confidence score."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = TokenizedTexts.of(texts)
        all_probs = np.column_stack([self.probabilities, self.stranger])
        word_log_probs = np.empty((len(words.distinct), all_probs.shape[1]))
        batch_size = _LATTICE_CELLS // all_probs.shape[1]
        for start in range(0, len(word_log_probs), batch_size):
            lattice = Lattice(self.trie, words.distinct[start : start + batch_size])
            word_log_probs[start : start + batch_size] = lattice.log_likelihoods(
                all_probs
            )
        text_log_probs = np.column_stack(
            [words.total_per_text(column) for column in word_log_probs.T]
        )
        # Words are far from independent, so divide the log-likelihood of n words by sqrt(n).
        logits = (
            text_log_probs / np.sqrt(np.maximum(np.diff(words.offsets), 1))[:, None]
        )
        known_logits = logits[:, :-1]
        max_logits = logits[:, :-1].max(axis=1)
        confidence = (max_logits >= logits[:, -1]) / np.exp(
            known_logits - max_logits[:, None]
        ).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        labels = np.array([*self.languages, UNDETERMINED], object)
        return {
            "lang_pred": labels[np.where(has_letter, known_logits.argmax(axis=1), -1)],
            "score": confidence * has_letter,
        }


def train_language_model(
    training_data: DataFrame,
    vocabulary: Vocabulary,
    sample_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows where either is null. With no valid rows it has no languages.

    A language with more than `sample_per_language` rows is downsampled to about that many by hashing `doc_id`
    and the text. Sampled texts are not truncated.
    """
    valid_rows = training_data.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", "text", "lang"
    )
    language_counts = sorted(valid_rows.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    uniform = np.full(
        (len(vocabulary.pieces), len(language_counts) + 1), 1 / len(vocabulary.pieces)
    )
    model = LanguageModel(
        Trie(vocabulary),
        tuple(lang for lang, _ in language_counts),
        uniform[:, :-1],
        uniform[:, -1],
    )
    if not language_counts:
        return model

    sampling_rates = [
        (lang, index, sample_per_language / num_rows)
        for index, (lang, num_rows) in enumerate(language_counts)
    ]
    languages = create_small_df(
        training_data.sparkSession,
        sampling_rates,
        "lang string, language int, rate double",
    )
    sample_filter = f"pmod(xxhash64(doc_id, text), {2**40}) < rate * {2**40}"
    sample = valid_rows.join(F.broadcast(languages), "lang").where(sample_filter)
    words = sample.selectExpr(
        "language", f"explode({regex_matches(fold_case('text'), WORD_PATTERN)}) AS word"
    )
    with scratch_space(training_data.sparkSession):
        word_counts = materialize(words.groupBy("language", "word").count())
        for _ in range(iterations):
            model = _run_em_step(model, word_counts)
    return model


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration. Only one count per piece and language is collected to the driver."""

    def compute_expected_counts(batch: pa.RecordBatch) -> Columns:
        counts = np.zeros_like(model.probabilities)
        for language in pc.unique(batch["language"]).to_pylist():
            language_rows = batch.filter(pc.equal(batch["language"], language))
            lattice = Lattice(model.trie, language_rows["word"].cast(pa.binary()))
            counts[:, language] = lattice.expected_counts(
                model.probabilities[:, language], language_rows["count"].to_numpy()
            )
        piece, language = np.nonzero(counts)
        return {"piece": piece, "language": language, "uses": counts[piece, language]}

    partial_counts = map_slices(
        word_counts,
        compute_expected_counts,
        "piece long, language long, uses double",
        sized_by="word",
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(*named_columns(uses="sum(uses)"))
        .toArrow()
    )
    counts = np.zeros_like(model.probabilities)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    probabilities = _smooth_counts(counts)
    uniform = 1 / len(counts)
    is_seen = counts.sum(axis=1) >= _MIN_EXPECTED_COUNT
    unknown_probs = np.where(
        is_seen,
        np.minimum(_UNKNOWN_LANGUAGE_SHARE * probabilities.max(axis=1), uniform),
        uniform,
    )
    return replace(model, probabilities=probabilities, stranger=unknown_probs)


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts to probabilities with Witten-Bell smoothing (Witten and Bell, 1991).

    Each language reserves probability mass for unseen pieces based on its number of distinct observed pieces,
    so that unseen words of a low-resource language are not attributed to the unknown-language model.
    """
    totals = counts.sum(axis=0)
    type_counts = np.minimum(counts, 1).sum(axis=0) + 1
    mle_probs = counts / np.maximum(totals, 1)
    unseen_mass = np.maximum(
        type_counts / (totals + type_counts), MIN_PROBABILITY * len(counts)
    )
    return (1 - unseen_mass) * (
        (1 - _BACKOFF_WEIGHT) * mle_probs
        + _BACKOFF_WEIGHT * mle_probs.mean(axis=1, keepdims=True)
    ) + unseen_mass / len(counts)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its confidence `score` (0 to 1), predicted from the full text only, without a shuffle.

    Text that is null or has no letters gets `und` and 0, as does all text if the model has no languages. Text unlike
    any known language gets the closest one with a score of 0. Ties are broken by language name. Rows are processed
    independently, regardless of id. Existing `lang_pred` and `score` columns are overwritten; others are preserved.
    """
    return with_text_results(documents, model.predict, "lang_pred string, score double")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, least_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows for which `with_language` detects a language with a score of at least `least_score`."""
    predictions = with_language(packed(documents, "text"), model)
    return unpack_documents(
        predictions.where(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)
        )
    )
