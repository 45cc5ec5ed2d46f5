"""Exact ranks, running totals and quantiles that never sort a whole table or group in one task.

Rows are range-partitioned and each partition is processed independently. A summary with one row
per partition supplies the offsets from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.functions.measures import value_where
from tallyhouse.operators.reshaping import unpivot
from tallyhouse.sources.storage import materialize


def _range_partition(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give both consumers the same partitions.
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )


def _cross_partition_sums(agg_expr: str, by: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions that sum `agg_expr` over a group's preceding partitions and over all its partitions."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    return (
        f"sum({agg_expr}) OVER ({partition_clause} ORDER BY _slice) - {agg_expr}",
        f"sum({agg_expr}) OVER ({partition_clause})",
    )


def with_rank(
    df: DataFrame, order: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add `rank` (1 to n by `order` within each `by` group) and `out_of` (the group size n).

    End `order` with a unique key for deterministic ranks. The `by` columns must not contain nulls.
    """
    partitioned_df = _range_partition(df, [*by, *order])
    preceding_expr, total_expr = _cross_partition_sums("count(*)", by)
    offsets_df = partitioned_df.groupBy(*by, "_slice").agg(
        *named_columns(_shift=f"{preceding_expr} - min(_place) + 1", out_of=total_expr)
    )
    joined_df = partitioned_df.join(materialize(offsets_df), [*by, "_slice"])
    return joined_df.selectExpr(*df.columns, "_place + _shift AS rank", "out_of")


def with_running_totals(
    df: DataFrame,
    count_columns: Sequence[str],
    order: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<column>` (including the current row) and `total_<column>` for each count column."""
    partitioned_df = _range_partition(df, [*by, *order])
    partition_key = [*by, "_slice"]
    running_window = f"PARTITION BY {', '.join(partition_key)} ORDER BY _place ROWS UNBOUNDED PRECEDING"
    summary_exprs, output_exprs = {}, []
    for column in count_columns:
        summary_exprs[f"_earlier_{column}"], summary_exprs[f"total_{column}"] = (
            _cross_partition_sums(f"sum({column})", by)
        )
        output_exprs += [
            f"_earlier_{column} + sum({column}) OVER ({running_window}) AS running_{column}",
            f"total_{column}",
        ]
    offsets_df = partitioned_df.groupBy(*partition_key).agg(
        *named_columns(**summary_exprs)
    )
    return partitioned_df.join(offsets_df, partition_key).selectExpr(
        *df.columns, *output_exprs
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probability: float
) -> dict[str, float]:
    """Return each column's exact quantile using linear interpolation. Columns with no non-null values are omitted."""
    values_df = unpivot(
        df, {column: f"CAST({column} AS double)" for column in columns}
    ).where("value IS NOT NULL")
    counts_df = values_df.groupBy("variable", "value").agg(F.expr("count(*) AS n"))
    cumulative_df = with_running_totals(
        counts_df, ["n"], order=["value"], by=["variable"]
    )
    lower_expr, upper_expr = (
        value_where(
            "value", f"{round_func}(position) BETWEEN running_n - n AND running_n - 1"
        )
        for round_func in ("floor", "ceil")
    )
    quantiles_df = (
        cumulative_df.withColumn("position", F.expr(f"{probability}D * (total_n - 1)"))
        .groupBy("variable")
        .agg(
            F.expr(
                f"{lower_expr} + max(position - floor(position)) * ({upper_expr} - {lower_expr})"
            )
        )
    )
    return dict(quantiles_df.collect())


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to double and impute nulls with each column's exact median, or with 0 if it is entirely null."""
    (has_nulls,) = df.agg(
        *named_columns(**{column: f"any({column} IS NULL)" for column in columns})
    ).collect()
    columns_with_nulls = [column for column in columns if has_nulls[column]]
    medians = exact_quantiles(df, columns_with_nulls, 0.5) if columns_with_nulls else {}
    fill_exprs = {
        column: f"coalesce(double({column}), {literal(medians.get(column, 0.0))})"
        for column in columns
    }
    return df.select(
        *named_columns(
            **{column: fill_exprs.get(column, column) for column in df.columns}
        )
    )
