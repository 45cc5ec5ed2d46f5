"""Remove passages that are exact or near duplicates of text in an earlier document.

A *window* is any sequence of `min_words` consecutive words. Its shingles are MinHashed with several hash functions.

1. Compact windows represent all windows. Their intervals are joined across the hash functions of a band, which
   gives each run of windows one *signature*. A common phrase alone rarely causes a signature collision.
2. A single shuffle finds the signatures shared with other documents. Text that shares any band is a *candidate*.
3. Each candidate window is verified against the earliest document containing each of its signatures. This
   resolves most copies of a passage with only a few comparisons, even if it occurs in a third of the corpus.
4. The earliest document may contain only part of a passage, so unmatched windows whose bands are all shared
   are compared with each other by exact hash. No exact duplicate is missed.
5. Windows that are still unmatched are checked against all other earlier documents with their signatures until
   one matches. This prevents an earlier excerpt or variant of a passage from masking its source.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.compact_windows import interval_coverage, find_true_runs
from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    prefilter_documents,
    texts_by_id,
    unpack_documents,
)
from tallyhouse.llm.passage_candidates import PassageRule, find_candidates
from tallyhouse.llm.passage_checks import find_exact_matches, verify_candidates
from tallyhouse.llm.passage_search import search_earlier_documents
from tallyhouse.sources.storage import materialize_with_cleanup, materialize


def find_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return repeated passages as `doc_id`, `start`, `end` and the `source_id` of the earlier document.

    Offsets are zero-based word positions, end exclusive. Earlier means a smaller id, so first occurrences and
    repeats within a document are not reported. Passages from different sources may overlap. Matching is
    case-insensitive for ASCII letters.

    Texts that are null or shorter than a window have no repeats, and empty input returns no rows. Ids are
    handled as in `deduplicate_by_id`, and other columns are ignored.
    """

    def build_matches() -> DataFrame:
        candidates = materialize(find_candidates(texts_by_id(documents), rule))
        verified = materialize(verify_candidates(candidates, rule))
        resolved = verified.unionByName(
            materialize(find_exact_matches(candidates, verified, rule))
        )
        matches = resolved.unionByName(
            search_earlier_documents(candidates, resolved, rule)
        )
        return matches.withColumn("end", F.col("end") + rule.min_words - 1)

    return materialize_with_cleanup(documents.sparkSession, build_matches)


def remove_repeated_passages(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_id` and remove the passages found by `find_repeated_passages`.

    Each word is removed with its trailing whitespace. Adds or replaces `shares_passage` (also true for source
    documents), `n_removed` (the number of words removed) and `source_ids` (the sources of those words). Other
    columns and unaffected texts, including nulls, are unchanged. Nearly all unaffected documents skip the shuffle.
    """
    targets_and_sources = repeats.selectExpr(
        "stack(2, doc_id, source_id, struct(start, `end`), source_id, NULL, NULL) AS (doc_id, source_id, span)"
    )
    spans_by_doc = targets_and_sources.groupBy("doc_id").agg(
        *named_columns(spans="collect_list(span)", sources="collect_set(source_id)")
    )
    candidate_docs, passthrough_docs = prefilter_documents(
        deduplicate_by_id(documents), targets_and_sources
    )
    removal_col = F.arrow_udf(_remove_word_spans, "text binary, n_removed long")(
        F.expr("binary(document.text)"), "spans"
    )
    cleaned = candidate_docs.join(spans_by_doc, "doc_id", "left").select(
        "document", "sources", removal_col.alias("cut")
    )
    output_exprs = {
        "shares_passage": "sources IS NOT NULL",
        "n_removed": "coalesce(cut.n_removed, 0)",
        "source_ids": "coalesce(sort_array(sources), array())",
        "text": "coalesce(string(cut.text), document.text)",
    }
    all_docs = cleaned.unionByName(
        passthrough_docs.select("document"), allowMissingColumns=True
    )
    return unpack_documents(
        all_docs.select("document", *named_columns(**output_exprs)), *output_exprs
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if not doc_spans:
            results.append(None)
            continue
        parts = re.split(f"({WORD_PATTERN})".encode(), text)
        starts, ends = (
            np.array([span[field] for span in doc_spans]) for field in ("start", "end")
        )
        is_removed = interval_coverage(starts, ends, len(parts) // 2) > 0
        retained_segments = (
            b"".join(parts[2 * start + 1 : 2 * end + 1])
            for start, end in zip(*find_true_runs(~is_removed), strict=True)
        )
        results.append(
            {
                "text": parts[0] + b"".join(retained_segments),
                "n_removed": int(is_removed.sum()),
            }
        )
    return pa.array(results, pa.struct({"text": pa.binary(), "n_removed": pa.int64()}))
