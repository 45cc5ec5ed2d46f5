"""Benchmark decontamination with a positional inverted index, using only built-in DataFrame functions.

The corpus is stored as postings. Phrase search anchors on the phrase's rarest term: subtracting the term's
offset from its postings gives all candidate start positions. Candidates are intersected with the postings of
the second rarest term, and the few that remain are checked against the postings of all other terms.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.corpus import (
    fold_case,
    regex_matches,
    deduplicate_by_id,
    texts_by_id,
    exclude_ids,
)
from tallyhouse.operators.skew import lookup_join, split_by_bloom_filter
from tallyhouse.sources.storage import (
    materialize_with_cleanup,
    materialize,
    create_small_df,
)

# A term is a run of lowercase ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]++"
END_TERM = ""

_TERMS_EXPR = regex_matches(fold_case("text"), TERM_PATTERN)


def build_index(documents: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Return the postings of all texts: `doc_id`, zero-based `position` and `term`. Materialize before searching.

    Each text ends with the sentinel `END_TERM`, whose position is the text's term count. If the search phrases are
    known in advance, pass their `term`s as `vocabulary` to prune nearly all postings of other terms.
    """
    index = texts_by_id(documents).selectExpr(
        "doc_id",
        f"posexplode({_TERMS_EXPR} || array('{END_TERM}')) AS (position, term)",
    )
    if vocabulary is None:
        return index
    search_terms = vocabulary.select("term").union(
        create_small_df(documents.sparkSession, [(END_TERM,)], "term string")
    )
    return split_by_bloom_filter(index, search_terms, ["term"])[0]


def write_index(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write the full index as Parquet to a new directory and return it for reuse with any benchmark.

    Each file holds the postings of a subset of the documents, sorted by term. There is no shuffle, so frequent
    terms cannot cause partition skew.
    """
    index = build_index(documents)
    index.sortWithinPartitions("term", "doc_id", "position").write.parquet(
        output_dir, compression="zstd"
    )
    return documents.sparkSession.read.schema(index.schema).parquet(output_dir)


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return `phrase_id`, `doc_id` and `start` for every match of `phrases` (a unique `phrase_id` and its `terms`).

    With `slop` 0 the terms must be consecutive. Otherwise this is a proximity search: each term may be up to `slop`
    positions from its expected position relative to the phrase's rarest term. An empty phrase never matches.
    """
    if slop < 0:
        raise ValueError("slop must be at least 0")
    terms = materialize(_rank_terms_by_rarity(index, phrases))
    anchors = terms.where("rarity = 1").select("term", "phrase_id", "offset")
    candidates = lookup_join(index, anchors, ["term"], ["doc_id"]).selectExpr(
        "phrase_id", "doc_id", "position - offset AS start"
    )
    for rarity_filter in ("rarity = least(2, length)", "rarity >= least(3, length)"):
        candidates = _intersect_postings(
            candidates, terms.where(rarity_filter), index, slop
        )
    return candidates


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Rank each phrase's terms by posting count, with `rarity` 1 for the rarest."""
    terms = phrases.selectExpr(
        "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
    )
    frequencies = materialize(
        split_by_bloom_filter(index, terms, ["term"])[0]
        .groupBy("term")
        .agg(*named_columns(postings="count(*)"))
    )
    return lookup_join(terms, frequencies, ["term"], ["phrase_id"], "left").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY phrase_id ORDER BY coalesce(postings, 0), offset) AS rarity",
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, index: DataFrame, slop: int
) -> DataFrame:
    """Keep the candidate start positions where all of the phrase's given `terms` match the index."""
    terms = terms.selectExpr(
        "phrase_id",
        "term",
        "offset",
        "count(*) OVER (PARTITION BY phrase_id) AS needed",
    )
    positions_expr = f"explode(sequence(start + offset - {slop}, start + offset + {slop})) AS position"
    expected_postings = materialize(
        lookup_join(candidates, terms, ["phrase_id"], ["doc_id"]).selectExpr(
            "*", positions_expr
        )
    )
    term_postings, _ = split_by_bloom_filter(index, terms, ["term"])
    candidate_postings, _ = split_by_bloom_filter(
        term_postings, expected_postings, ["doc_id", "position"]
    )
    matches = expected_postings.join(
        candidate_postings, ["doc_id", "position", "term"], "left_semi"
    )
    match_counts = matches.groupBy("phrase_id", "doc_id", "start", "needed").agg(
        *named_columns(present="count(DISTINCT offset)")
    )
    return match_counts.where("present = needed").select("phrase_id", "doc_id", "start")


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Measure each document's overlap with a benchmark of `item_id` and `text`.

    A window is `window` consecutive terms of an item, or the whole item if it is shorter. Returns one row per document:
    `doc_id`, `n_words`, `n_hit` (words covered by any matching window), `item_ids` (sorted) and `contaminated`
    (`n_hit` is positive and at least `threshold * n_words`). See `find_phrases` for `slop`.

    Null or empty text has no words in either input. Duplicate items count once, and an item with a null id counts
    towards `n_hit` but is not listed. Document ids are handled as in `deduplicate_by_id`, and other columns are
    ignored. An empty benchmark flags nothing, and an empty corpus returns no rows.
    """

    def build_report() -> DataFrame:
        vocabulary = benchmark.selectExpr(f"explode({_TERMS_EXPR}) AS term")
        index = materialize(build_index(documents, vocabulary), compression="zstd")
        return _flag_contaminated(
            _count_benchmark_hits(index, benchmark, window, slop), threshold
        )

    return materialize_with_cleanup(documents.sparkSession, build_report)


def measure_contamination_from_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Compute the `measure_contamination` report from an index saved by `write_index`, without reading the corpus."""
    return materialize_with_cleanup(
        index.sparkSession,
        lambda: _flag_contaminated(
            _count_benchmark_hits(index, benchmark, window, slop), threshold
        ),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold: float = 0.05,
) -> DataFrame:
    """Drop the documents flagged by `measure_contamination`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents,
        measure_contamination(documents, benchmark, window, threshold).where(
            "contaminated"
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct sliding window of each item: `item_id`, `terms` and their hash `phrase_id`."""
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.selectExpr("item_id", f"{_TERMS_EXPR} AS words").where(
        "size(words) > 0"
    )
    slice_expr = f"transform(sequence(first, least(first + {window}, size(words)) - 1), place -> words[place])"
    windows_expr = f"transform(sequence(0, greatest(size(words) - {window}, 0)), first -> {slice_expr})"
    windows = items.selectExpr(
        "item_id", f"explode({windows_expr}) AS terms"
    ).distinct()
    return windows.selectExpr("*", "xxhash64(terms) AS phrase_id")


def _flag_contaminated(hits: DataFrame, threshold: float) -> DataFrame:
    min_ratio = Fraction(threshold).limit_denominator(1_000_000)
    meets_threshold = f"n_hit > 0 AND n_hit * {min_ratio.denominator} >= n_words * {min_ratio.numerator}"
    return hits.selectExpr("*", f"{meets_threshold} AS contaminated")


def _count_benchmark_hits(
    index: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    windows = materialize(_build_benchmark_windows(benchmark, window))
    occurrences = find_phrases(
        index, windows.select("phrase_id", "terms").distinct(), slop
    )
    items = windows.selectExpr("phrase_id", "item_id", "size(terms) AS length")
    hits_per_document = (
        lookup_join(occurrences, items, ["phrase_id"], ["doc_id"])
        .groupBy("doc_id")
        .agg(
            *named_columns(
                spans="collect_set(struct(start, length))",
                item_ids="sort_array(collect_set(item_id))",
            )
        )
    )
    hit_positions_expr = "array_distinct(flatten(transform(spans, span -> sequence(span.start, span.start + span.length - 1))))"
    return (
        index.where(f"term = '{END_TERM}'")
        .selectExpr("doc_id", "bigint(position) AS n_words")
        .join(hits_per_document, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            f"bigint(coalesce(array_size(filter({hit_positions_expr}, place -> place >= 0 AND place < n_words)), 0)) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )
