"""PII detection by bootstrapped pattern extraction, using only built-in DataFrame functions.

Strict rules detect email addresses, IP addresses, card numbers and phone numbers, which serve as seeds. Every
identifier-like string is an *instance*, and its surrounding words form its context *patterns*. Patterns are
scored by the confidence of their instances, and instances by the trusted patterns that match them. A few
iterations (following Agichtein and Gravano, 2000) discover identifier formats that no rule covers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import bind_variable, literal, named_columns
from tallyhouse.llm.corpus import (
    regex_matches,
    deduplicate_by_id,
    prefilter_documents,
    texts_by_id,
    unpack_documents,
)
from tallyhouse.operators.skew import lookup_join, with_group_totals
from tallyhouse.sources.storage import materialize_with_cleanup, materialize

DISCOVERED_KIND = "identifier"

_DIGITS_EXPR = "regexp_replace(value, '[^0-9]', '')"
_DOUBLED_DIGIT_SUMS = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
_LUHN_TERMS = (
    f"transform(reverse({regex_matches('value', '[0-9]')}),"
    f" (digit, place) -> if(place % 2 = 1, {_DOUBLED_DIGIT_SUMS}[int(digit)], int(digit)))"
)


@dataclass(frozen=True)
class _DetectionRule:
    """A regex, a SQL predicate that validates the matched `value`, and a required character used as a prefilter."""

    pattern: str
    test: str
    telltale: str = ""


# The four base PII kinds, in reporting order. Quantifiers are possessive and anchored to the start of a
# character run, so long runs match in linear time without growing the stack.
BASE_RULES = {
    "email": _DetectionRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        "@",
    ),
    "ip": _DetectionRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> try_cast(part AS double) <= 255)",
    ),
    "card": _DetectionRule(
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS_EXPR}) BETWEEN 14 AND 19 AND aggregate({_LUHN_TERMS}, 0, (total, term) -> total + term) % 10 = 0",
    ),
    "phone": _DetectionRule(
        r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS_EXPR}) BETWEEN 10 AND 15", "+"
    ),
}

# Alphanumerics joined by punctuation, or separated digit groups, containing an at sign or at least six digits.
_CANDIDATE_RULE = _DetectionRule(
    r"(?<![\p{L}0-9._%+/@-])[+(]?(?=[A-Za-z._%+/-]*+[0-9@])[A-Za-z0-9]++"
    r"(?:[._%+/@-][A-Za-z0-9]++|(?<=[0-9])[ ()]{1,2}[0-9]++)*+",
    f"contains(value, '@') OR length({_DIGITS_EXPR}) >= 6",
)
_CONTEXT_CHARACTERS = 60


def find_personal_data(
    documents: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.7,
    min_support: int = 3,
) -> DataFrame:
    """Return one row per PII span, with `doc_id`, `kind`, `start`, `end` and `confidence`.

    Offsets are zero-based code points, end exclusive. Each rule in `BASE_RULES` is matched independently,
    leftmost first, so spans of different kinds may overlap. These matches have confidence 1. In each of the
    `iterations`, a pattern is trusted if its distinct instances reach a mean confidence of `min_confidence` and
    a total confidence of `min_support`. Every occurrence of a value discovered by a trusted pattern is labeled
    `identifier`. Duplicate texts add no evidence.

    Null or empty texts have no spans, and empty input returns no rows. Ids are handled as in
    `deduplicate_by_id`, and other columns are ignored.
    """

    def build_spans() -> DataFrame:
        mentions = materialize(_extract_mentions(texts_by_id(documents)))
        instances = mentions.where(f"kind = '{DISCOVERED_KIND}'")
        graph = materialize(_build_pattern_graph(instances))
        for _ in range(iterations):
            graph = materialize(
                _propagate_confidence(graph, min_confidence, min_support)
            )
        learned_values = (
            graph.where("confidence > 0 AND NOT seed")
            .groupBy("value")
            .agg(*named_columns(confidence="max(confidence)"))
        )
        discovered_spans = lookup_join(instances, learned_values, ["value"], ["doc_id"])
        base_spans = mentions.where(f"kind <> '{DISCOVERED_KIND}'").withColumn(
            "confidence", F.lit(1.0)
        )
        return base_spans.unionByName(discovered_spans).select(
            "doc_id", "kind", "start", "end", "confidence"
        )

    return materialize_with_cleanup(documents.sparkSession, build_spans)


def _rule_matches_expr(kind: str, rule: _DetectionRule) -> str:
    """Build SQL for a rule's matches in `text`, each with its distance from the previous match and its context."""
    match_expr = (
        f"named_struct('kind', '{kind}', 'place', place, 'value', value, 'gap', length(gaps[place]), 'before',"
        f" right(gaps[place], {_CONTEXT_CHARACTERS}), 'after', left(gaps[place + 1], {_CONTEXT_CHARACTERS}))"
    )
    values_expr = f"if(contains(text, '{rule.telltale}'), {regex_matches('text', rule.pattern)}, array())"
    gaps_expr = f"if(size(found) > 0, split(text, {literal(rule.pattern)}), array())"
    return bind_variable(
        "found",
        values_expr,
        bind_variable(
            "gaps", gaps_expr, f"transform(found, (value, place) -> {match_expr})"
        ),
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract base rule spans and candidate instances in a single scan of the texts."""
    rules = {**BASE_RULES, DISCOVERED_KIND: _CANDIDATE_RULE}
    match_exprs = ", ".join(
        _rule_matches_expr(kind, rule) for kind, rule in rules.items()
    )
    validation_cases = " ".join(
        f"WHEN '{kind}' THEN {rule.test}" for kind, rule in rules.items()
    )
    end_expr = "sum(gap + length(value)) OVER (PARTITION BY doc_id, kind ORDER BY place ROWS UNBOUNDED PRECEDING)"
    return (
        texts.where("text RLIKE '[0-9@]'")
        .selectExpr("doc_id", f"inline(concat({match_exprs}))")
        .selectExpr("*", f"{end_expr} AS `end`")
        .where(f"CASE kind {validation_cases} END")
        .selectExpr(
            "doc_id",
            "kind",
            "`end` - length(value) AS start",
            "`end`",
            "value",
            "before",
            "after",
        )
    )


def _build_pattern_graph(instances: DataFrame) -> DataFrame:
    """Return the distinct (`pattern`, `value`) edges, with a `seed` flag and the value's initial `confidence`.

    An instance has up to three patterns: the preceding word, the two preceding words, and one word on each side.
    """
    word_regex = r"\p{L}+"
    contexts = instances.selectExpr(
        "value",
        f"reverse({regex_matches('lower(before)', word_regex)}) AS lead",
        f"get({regex_matches('lower(after)', word_regex)}, 0) AS trail",
    )
    prev_word_expr = "get(lead, 0) || ' _'"
    patterns_expr = f"array({prev_word_expr}, get(lead, 1) || ' ' || {prev_word_expr}, {prev_word_expr} || ' ' || trail)"
    edges = (
        contexts.selectExpr(f"explode({patterns_expr}) AS pattern", "value")
        .where("pattern IS NOT NULL")
        .distinct()
    )
    is_seed_expr = " OR ".join(
        f"exists({regex_matches('value', rule.pattern)}, value -> {rule.test})"
        for rule in BASE_RULES.values()
    )
    return edges.selectExpr("*", f"{is_seed_expr} AS seed").selectExpr(
        "*", "if(seed, 1D, 0D) AS confidence"
    )


def _propagate_confidence(
    graph: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Run one iteration: score patterns by their instances, then instances by their trusted patterns.

    Instance confidence is the noisy-OR of its trusted patterns' scores. Smoothing with one negative
    pseudo-count keeps every pattern score below 1.
    """
    with_pattern_stats = with_group_totals(
        graph, ["pattern"], ["value"], support=("sum", "confidence"), reach=("sum", "1")
    )
    is_trusted_expr = f"round(support, 6) >= greatest({min_support}, round({min_confidence}D * reach, 6))"
    with_log_error = with_pattern_stats.selectExpr(
        "*", f"if({is_trusted_expr}, log1p(-support / (reach + 1)), 0D) AS doubt"
    )
    combined = with_group_totals(
        with_log_error, ["value"], ["pattern"], all_doubt=("sum", "doubt")
    )
    return combined.selectExpr(
        "pattern",
        "value",
        "seed",
        "if(seed, 1D, round(1 - exp(all_doubt), 6)) AS confidence",
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_id` and replace each span with its kind in brackets, such as `[email]`.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including nulls, are
    unchanged, and nearly all of them skip the shuffle.
    """
    preceding_window = "PARTITION BY doc_id ORDER BY start, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    spans_by_doc = (
        spans.selectExpr(
            "doc_id",
            "kind",
            "start",
            "`end`",
            f"coalesce(max(`end`) OVER ({preceding_window}), 0) AS resume",
        )
        .groupBy("doc_id")
        .agg(
            *named_columns(
                cuts="sort_array(collect_list(struct(start, kind, resume)))",
                last="max(`end`)",
            )
        )
    )
    segment_expr = "substr(document.text, int(cut.resume) + 1, int(cut.start - cut.resume)) || '[' || cut.kind || ']'"
    prefix_expr = f"array_join(transform(filter(cuts, cut -> cut.start >= cut.resume), cut -> {segment_expr}), '')"
    text_expr = f"coalesce({prefix_expr} || substr(document.text, int(last) + 1), document.text)"
    candidate_docs, passthrough_docs = prefilter_documents(
        deduplicate_by_id(documents), spans
    )
    redacted = candidate_docs.join(spans_by_doc, "doc_id", "left").selectExpr(
        "document", f"{text_expr} AS text"
    )
    return unpack_documents(
        redacted.unionByName(passthrough_docs.select("document", "document.text")),
        "text",
    )
