"""Approximate monthly metrics computed with mergeable sketches, in a single pass with bounded state per month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import month_from_key, year_from_key
from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.plans.gold import bands
from tallyhouse.plans.tables import Tables


def balance_percentiles(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate p50, p90 and p99 closing balances by month, with a relative rank error of 1/`accuracy`."""
    percentiles_expr = (
        f"percentile_approx(closing_balance, array(0.5, 0.9, 0.99), {accuracy})"
    )
    return (
        tables["fact_account_month"]
        .where("closing_balance IS NOT NULL")
        .groupBy("year_month")
        .agg(*named_columns(comptes="count(*)", p=percentiles_expr))
        .selectExpr(
            "year_month", "comptes", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def active_accounts(tables: Tables, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct account counts by month and channel, with an all-channel total labelled 'Tous'.

    A theta sketch keeps the 2**`sketch_bits` smallest hashes. It is exact up to that cardinality; above it,
    the standard error is 0.8% with 14 bits. The estimate depends only on the set of distinct accounts.
    """
    channels = (bands.INTERNAL, bands.COUNTER, bands.CARD, bands.TRANSFER)
    predicates = {channel: f"channel = {literal(channel)}" for channel in channels} | {
        "Tous": "true"
    }
    structs_sql = ", ".join(
        f"struct({literal(label)} AS canal, count_if({predicate}) AS operations, "
        f"theta_sketch_estimate(theta_sketch_agg(account_key, {sketch_bits}) FILTER (WHERE {predicate})) AS comptes)"
        for label, predicate in predicates.items()
    )
    return (
        tables.activity()
        .groupBy(
            *named_columns(
                year=year_from_key("date_key"), month=month_from_key("date_key")
            )
        )
        .agg(*named_columns(entries=f"array({structs_sql})"))
        .selectExpr(
            "format_string('%d-%02d', year, month) AS year_month", "inline(entries)"
        )
        .where("operations > 0")
    )
