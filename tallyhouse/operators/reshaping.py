"""Reshaping helpers for unpivoting columns and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal, named_columns


def unpivot(
    df: DataFrame,
    values: Mapping[str, str],
    keep: Sequence[str] = (),
    into: tuple[str, str] = ("variable", "value"),
) -> DataFrame:
    """Return one row per input row and labelled expression, so that all expressions share one scan and one shuffle."""
    pairs = ", ".join(f"{literal(label)}, {sql}" for label, sql in values.items())
    return df.selectExpr(*keep, f"stack({len(values)}, {pairs}) AS ({', '.join(into)})")


def aggregate_metrics(df: DataFrame, **aggregates: str) -> DataFrame:
    """Return global aggregates as `metric` and `value` rows, one per aggregate even if the input is empty."""
    metrics_df = df.agg(
        *named_columns(
            **{name: f"CAST({sql} AS double)" for name, sql in aggregates.items()}
        )
    )
    return unpivot(
        metrics_df, {name: f"`{name}`" for name in aggregates}, into=("metric", "value")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
