"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only SQL expressions.

Each k-gram of words gets a rolling hash. From each window of `window` consecutive hashes, the minimum is
selected along with its position, taking the rightmost on a tie. Two texts that share `window + k - 1`
consecutive words are guaranteed to share a hash, matches shorter than `k` words are never detected, and about
2 / (window + 1) of the hashes are retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import array_literal, bind_variable
from tallyhouse.llm.corpus import WORD_PATTERN, regex_matches

_POSITION_MASK = 2**31 - 1


def _fold_shifted(values: str, shifts: list[int], source: str, merge_expr: str) -> str:
    """Build SQL that folds over `shifts`, merging each element `here` with the one that far `ahead` in `source`."""
    shifted = f"slice({source}, shift + 1, size({source}))"
    fold_step = (
        f"(folded, shift) -> zip_with(folded, {shifted}, (here, ahead) -> {merge_expr})"
    )
    return f"aggregate({array_literal(shifts, 'int')}, {values}, {fold_step})"


def _hash_kgrams(text: str, k: int) -> str:
    """Build SQL for the shift-and-XOR rolling hash of each k-gram, computed for all positions at once."""
    word_hashes = f"transform({regex_matches(f'lower({text})', WORD_PATTERN)}, word -> xxhash64(word))"
    rolling_hashes = _fold_shifted(
        "words", list(range(1, k)), "words", "shiftleft(here, 1) ^ coalesce(ahead, 0L)"
    )
    return bind_variable(
        "words",
        word_hashes,
        f"slice({rolling_hashes}, 1, greatest(size(words) - {k - 1}, 1))",
    )


def winnow(text: str, k: int = 5, window: int = 8) -> str:
    """Build SQL for a text's fingerprint: an array of zero-based word `position` and `hash`, in text order.

    Case and whitespace differences are ignored. Hashes are ranked by their upper 33 bits, leaving the lower bits
    for the position as a tiebreaker. Window minima are computed by doubling, so the cost is linear in text length.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be positive")
    sort_keys = f"transform(grams, (gram, place) -> (gram | {_POSITION_MASK}) - place)"
    doubling_shifts = [
        min(1 << power, window - (1 << power))
        for power in range((window - 1).bit_length())
    ]
    minima = _fold_shifted(sort_keys, doubling_shifts, "folded", "least(here, ahead)")
    selected_keys = (
        f"array_distinct(slice({minima}, 1, greatest(size(grams) - {window - 1}, 1)))"
    )
    positions = f"transform({selected_keys}, key -> int(~key & {_POSITION_MASK}))"
    entries = f"transform({positions}, place -> named_struct('position', place, 'hash', grams[place]))"
    return bind_variable("grams", _hash_kgrams(text, k), entries)


def fingerprint_similarity(left: str, right: str) -> str:
    """Build SQL for the Jaccard similarity of the hashes in two fingerprint columns (1 if both are empty)."""
    intersection_size, union_size = (
        f"size({set_op}({left}.hash, {right}.hash))"
        for set_op in ("array_intersect", "array_union")
    )
    return f"coalesce(try_divide({intersection_size}, {union_size}), 1D)"


def format_fingerprint(fingerprint: str) -> str:
    """Build SQL that formats a fingerprint column as comma-separated `position:hash` entries with hex hashes."""
    return f"array_join(transform({fingerprint}, mark -> concat(mark.position, ':', hex(mark.hash))), ',')"


def with_fingerprints(documents: DataFrame, k: int = 5, window: int = 8) -> DataFrame:
    """Add a `fingerprint` column by applying `winnow` to the full text, without a shuffle.

    Null or blank text gets an empty fingerprint, and text shorter than a k-gram or a window gets one entry. Rows are
    processed independently, regardless of id. An existing `fingerprint` is overwritten; other columns are preserved.
    """
    return documents.withColumn("fingerprint", F.expr(winnow("text", k, window)))
