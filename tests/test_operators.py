"""Tests for the generic operators against brute-force references, using skewed data across many partitions."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tallyhouse.operators.checks import ConstraintViolation, enforce_constraints
from tallyhouse.operators.ordering import exact_quantiles, fill_with_medians, with_rank
from tallyhouse.operators.panel import fill_gaps
from tallyhouse.operators.repeats import first_copies, flag_duplicates
from tallyhouse.sources.storage import create_small_df


@pytest.fixture(scope="module")
def cases():
    """Generate samples where `tied` has the same value in a third of the rows and `fine` has no ties."""
    rng = random.Random(1)
    labels = [int(rng.random() < 0.3) for _ in range(400)]
    tied = [
        0.0 if rng.random() < 1 / 3 else float(round(rng.gauss(label, 2)))
        for label in labels
    ]
    return pd.DataFrame(
        {
            "id": range(400),
            "label": labels,
            "tied": tied,
            "fine": [rng.gauss(y, 1) for y in labels],
        }
    )


@pytest.fixture(scope="module")
def rows(spark, cases):
    return create_small_df(
        spark,
        cases.itertuples(index=False),
        "id bigint, label int, tied double, fine double",
    )


def pairwise_auc(scores, labels):
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def test_ranks_are_consecutive_across_partitions(rows, cases, like_a_cluster):
    ranked = (
        with_rank(rows, [F.desc("tied"), "id"], by=["label"])
        .toPandas()
        .sort_values("id")
    )
    assert (
        ranked["rank"].tolist()
        == cases.groupby("label")["tied"].rank("first", ascending=False).tolist()
    )
    assert (
        ranked["out_of"].tolist()
        == cases.groupby("label")["id"].transform("size").tolist()
    )


def test_quantiles_are_exact(rows, cases, like_a_cluster):
    expected = cases[["tied", "fine"]].quantile(0.75).to_dict()
    assert exact_quantiles(rows, ["tied", "fine"], 0.75) == pytest.approx(
        expected, rel=1e-14
    )


def test_nulls_are_imputed_with_median_or_zero(spark):
    df = create_small_df(
        spark, [(1, None), (None, None), (4, None)], "some bigint, none double"
    )
    assert sorted(map(tuple, fill_with_medians(df, df.columns).collect())) == [
        (1, 0),
        (2.5, 0),
        (4, 0),
    ]


def test_distinguishes_duplicates_from_first_occurrences(rows, cases, like_a_cluster):
    assert {row.id for row in first_copies(rows, ["tied"], "id").collect()} == set(
        cases.drop_duplicates("tied").id
    )
    positives = cases[cases.label == 1]
    flagged_rows = flag_duplicates(rows, ["tied"], "id", among="label = 1").collect()
    assert len(flagged_rows) == len(cases)
    assert {row.id for row in flagged_rows if row.is_repeat} == set(
        positives[positives.duplicated("tied")].id
    )


def test_fill_gaps_adds_missing_periods_and_forward_fills_from_before_start(spark):
    observed = [
        ("a", 1, None, 1, 10),
        ("a", 3, 3, 0, None),
        ("a", 5, None, 2, 20),
        ("b", 6, 6, 0, None),
    ]
    no_start_row = ("c", 2, None, 1, 30)
    sparse_df = create_small_df(
        spark,
        [*observed, no_start_row],
        "key string, month int, start int, n int, level int",
    )
    filled_df = fill_gaps(
        sparse_df, "key", "month", "start", "6", carried=["level"]
    ).orderBy("key", "month")
    expected = [
        ("a", 3, 0, 10),
        ("a", 4, None, 10),
        ("a", 5, 2, 20),
        ("a", 6, None, 20),
        ("b", 6, 0, None),
    ]
    assert list(map(tuple, filled_df.collect())) == expected


def test_error_message_names_violated_constraint(rows):
    assert enforce_constraints("cases", rows, ["id"], ["id >= 0"]) == (400, 0)
    with pytest.raises(
        ConstraintViolation, match="398 rows of cases lack or repeat the key label"
    ):
        enforce_constraints("cases", rows, ["label"])
    with pytest.raises(ConstraintViolation, match="{'id > 2': 3}"):
        enforce_constraints("cases", rows, ["id"], ["id >= 0", "id > 2"])
