"""Mix sources to target weights with exact word budgets, using only DataFrame functions.

Each source's documents are sorted by a hash key, which gives a deterministic pseudo-random order. A source is
repeated for as many full epochs as its budget allows, then sampled in that order until the running word count
reaches the budget. The sort and the running totals are distributed across tasks, even for a very large source.
They use only word counts, and the texts need only their source's cutoff, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import array_literal, literal, named_columns
from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    packed,
    texts_by_id,
    unpack_documents,
)
from tallyhouse.operators.ordering import with_rank, with_running_totals
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.storage import materialize_with_cleanup, materialize

# Non-null join key that keeps a null source distinct from every named source.
_SOURCE_KEY = "coalesce('=' || source, '')"
_FIRST_WORDS_PATTERN = rf"^(?>\s*{WORD_PATTERN}){{%d}}+"


def round_robin_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    ranked = with_rank(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    return ranked.selectExpr(
        "source",
        f"{array_literal(cycle, 'double')}[int((rank - 1) % {len(cycle)})] AS weight",
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each `doc_id` with its `size` in words, its source's `source_size` and `target`, and the words `taken`.

    The total budget is `scale` times the corpus word count, split across sources in proportion to `weights`, a
    DataFrame of `source` and `weight`. Each target is capped at `max_epochs` times the source size, and the excess
    is redistributed by weight. The words sampled from a source, including repeats, exactly match its rounded target.

    A null source is treated as a separate source. Sources without a positive weight are not sampled, and multiple
    weights for a source are summed. Null or blank texts have size 0. IDs are handled as in `deduplicate_by_id` and
    break ties, other columns are ignored, and empty input returns no rows.
    """
    output_columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "epochs * size + last_words AS taken",
    )
    return materialize_with_cleanup(
        documents.sparkSession,
        lambda: _build_sampling_plan(
            documents, weights, scale, max_epochs, seed
        ).selectExpr(*output_columns),
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mix described by `plan_mix`, with the input columns and one row per sampled copy of a document.

    In each source, the copy that exhausts the budget is truncated after its last sampled word, and its `n_chars`
    is updated if that column exists. Documents without words are never sampled.
    """
    documents = deduplicate_by_id(documents)

    def compute_cutoffs() -> DataFrame:
        is_cutoff = "words_left >= 0 AND words_left < size"
        plan = _build_sampling_plan(documents, weights, scale, max_epochs, seed).where(
            is_cutoff
        )
        return plan.selectExpr(
            "origin", "epochs", "struct(draw, doc_id) AS cut", "last_words"
        )

    sort_key = (
        f"struct({_sampling_hash(seed)} AS draw, bigint(doc_id) AS doc_id) AS place"
    )
    non_blank = packed(
        documents.where(f"text RLIKE {literal(WORD_PATTERN)}"),
        f"{_SOURCE_KEY} AS origin",
        sort_key,
    )
    copies = lookup_join(
        non_blank,
        materialize_with_cleanup(documents.sparkSession, compute_cutoffs),
        ["origin"],
        ["place"],
    ).selectExpr(
        "*",
        "posexplode(array_repeat(0, int(epochs) + int(place < cut OR place = cut AND last_words > 0)))",
    )
    is_truncated = F.expr("pos = epochs AND place = cut")
    truncated_text = F.expr(
        f"regexp_extract(document.text, format_string({literal(_FIRST_WORDS_PATTERN)}, last_words), 0)"
    )
    truncated_columns = {"text": truncated_text}
    if "n_chars" in documents.columns:
        truncated_columns["n_chars"] = F.length(truncated_text).cast(
            documents.schema["n_chars"].dataType
        )
    updates = {
        name: F.when(is_truncated, value).otherwise(F.col("document")[name])
        for name, value in truncated_columns.items()
    }
    return unpack_documents(copies.withColumns(updates), *updates)


def _sampling_hash(seed: int) -> str:
    return f"xxhash64(bigint(doc_id), {seed})"


def _build_sampling_plan(
    documents: DataFrame, weights: DataFrame, scale: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return each document's full `epochs`, plus its partial-epoch budget (`words_left`) and usage (`last_words`)."""
    if scale < 0 or max_epochs < 1:
        raise ValueError("scale must be at least 0, and max_epochs at least 1")
    texts = texts_by_id(documents, f"{_SOURCE_KEY} AS origin")
    word_count = f"bigint(regexp_count(text, {literal(WORD_PATTERN)}))"
    doc_sizes = materialize(
        texts.selectExpr(
            "doc_id",
            "origin",
            f"{word_count} AS size",
            f"{_sampling_hash(seed)} AS draw",
        )
    )
    with_targets = lookup_join(
        doc_sizes,
        materialize(_compute_source_targets(doc_sizes, weights, scale, max_epochs)),
        ["origin"],
        ["doc_id"],
    )
    running_totals = with_running_totals(
        with_targets, ["size"], order=["draw", "doc_id"], by=["origin"]
    )
    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    remaining = f"{budget} % {epoch_size} - (running_size - size)"
    return running_totals.select(
        "*",
        *named_columns(
            epochs=f"{budget} div {epoch_size}",
            words_left=remaining,
            last_words=f"least(greatest({remaining}, 0), size)",
        ),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target word count using non-iterative water-filling.

    Sources reach their cap in order of size-to-weight ratio. For each source, assuming that all preceding sources
    are capped gives a candidate level (words per unit of weight) for the rest. No candidate exceeds the true level
    and one equals it, so the maximum is correct.
    """
    source_weights = (
        weights.where("weight > 0")
        .groupBy(*named_columns(origin=_SOURCE_KEY))
        .agg(*named_columns(weight="sum(double(weight))"))
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(*named_columns(source_size="sum(size)"))
        .join(source_weights, "origin", "left")
    )
    (total_words,) = sources.agg(F.expr("coalesce(sum(source_size), 0)")).first()
    weighted_sources = sources.where("weight > 0").selectExpr(
        "*", "source_size / weight AS depth"
    )
    running_totals = with_running_totals(
        weighted_sources, ["source_size", "weight"], order=["depth", "origin"]
    )
    remaining_words = f"{literal(float(scale * total_words))} - {max_epochs} * (running_source_size - source_size)"
    remaining_weight = "total_weight - running_weight + weight"
    (level,) = running_totals.agg(
        F.expr(f"coalesce(max(({remaining_words}) / ({remaining_weight})), 0D)")
    ).first()
    target = f"least(double({max_epochs} * source_size), {literal(level)} * coalesce(weight, 0D))"
    return sources.selectExpr("origin", "source_size", f"{target} AS target")
