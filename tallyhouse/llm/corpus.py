"""Shared helpers for corpus operators: document ids, tokenization and column pass-through."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import literal
from tallyhouse.operators.repeats import first_copies
from tallyhouse.operators.skew import split_by_bloom_filter
from tallyhouse.sources.storage import materialize

# Default definition of a word, unless an operator specifies its own: a run of anything but ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DOC_ID_EXPR = "bigint(doc_id) AS doc_id"


def fold_case(text: str) -> str:
    """Return SQL that lowercases A-Z and leaves all other characters unchanged."""
    is_ascii = f"octet_length({text}) = length({text})"
    return f"if({is_ascii}, lower({text}), translate({text}, '{ascii_uppercase}', '{ascii_lowercase}'))"


def regex_matches(text: str, pattern: str) -> str:
    """Return SQL that extracts non-overlapping matches from left to right. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0)"


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators whose output is keyed by id.

    Rows with a null `doc_id` are dropped. For duplicate ids, the row whose text sorts last is kept, with ties
    broken by the greatest JSON representation. Only texts with duplicate ids, plus a few Bloom filter false
    positives, are shuffled, and their deduplicated result is materialized for reuse.
    """
    valid_df = documents.where("doc_id IS NOT NULL")
    duplicate_ids = (
        valid_df.selectExpr(_DOC_ID_EXPR).groupBy("doc_id").count().where("count > 1")
    )
    if duplicate_ids.isEmpty():
        return valid_df
    candidates_df, unmatched_df = prefilter_documents(
        valid_df, materialize(duplicate_ids)
    )
    deduplicated_df = first_copies(
        candidates_df, ["doc_id"], "document.text DESC, to_json(document) DESC"
    )
    return unpack_documents(unmatched_df.unionByName(materialize(deduplicated_df)))


def texts_by_id(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Apply `deduplicate_by_id`, then select `doc_id`, `text` (nulls replaced with '') and any `extra_exprs`."""
    return deduplicate_by_id(documents).selectExpr(
        _DOC_ID_EXPR, "coalesce(text, '') AS text", *extra_exprs
    )


def prefilter_documents(
    documents: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for `ids` and definite non-matches.

    A Bloom filter avoids shuffling the documents. Both outputs contain the `packed` struct and `doc_id`.
    """
    return split_by_bloom_filter(
        packed(documents, _DOC_ID_EXPR), ids.selectExpr(_DOC_ID_EXPR), ["doc_id"]
    )


def exclude_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join documents against `excluded_ids` on `doc_id`. Rows ruled out by the Bloom filter skip the shuffle."""
    candidates_df, unmatched_df = prefilter_documents(documents, excluded_ids)
    return unpack_documents(
        unmatched_df.unionByName(
            candidates_df.join(
                excluded_ids.selectExpr(_DOC_ID_EXPR), "doc_id", "left_anti"
            )
        )
    )


def packed(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Pack all columns into a `document` struct to avoid collisions with temporary columns, and add `extra_exprs`."""
    return documents.selectExpr("struct(*) AS document", *extra_exprs)


def unpack_documents(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `document` struct and add `result_columns`, replacing any fields of the same name in place."""
    remaining = {name.lower(): name for name in result_columns}
    document_columns = [
        (
            F.col(remaining.pop(name.lower()))
            if name.lower() in remaining
            else F.col("document")[name].alias(name)
        )
        for name in rows.schema["document"].dataType.names
    ]
    return rows.select(*document_columns, *remaining.values())
