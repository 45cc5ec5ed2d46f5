"""Tests for SCD Type 2 dimension history and the population stability index (PSI)."""

import math
from datetime import date

import numpy as np
import pytest

from tallyhouse.operators.history import HistoryTable
from tallyhouse.operators.stability import population_stability_index
from tallyhouse.plans.gold import jobs
from tallyhouse.sources.storage import create_small_df
from tests import odd_rows
from tests.support import ExpectedResults, assert_same_rows, write_raw_tables


def test_merge_creates_version_only_when_tracked_column_changes(spark, tmp_path):
    first, second, third = (date(2020, month, 1) for month in (1, 2, 3))
    rows = {
        first: [(1, "a", 0), (2, None, 0), (3, "a", 0)],
        second: [(1, "b", 0), (2, None, 9), (4, None, 0)],
        third: [(1, "a", 0), (2, "c", 0), (3, "a", 0)],
    }
    snapshots = {
        day: create_small_df(spark, values, "id bigint, kind string, other int")
        for day, values in rows.items()
    }
    history = HistoryTable(str(tmp_path), snapshots[first], "id", ["kind"])
    for day in (first, second, second, third):
        history.merge(snapshots[day], day)
    (tmp_path / "changes" / str(third.toordinal()) / "_COMMITTED").unlink()
    assert history.last_load() == second
    history.merge(snapshots[third], third)

    assert sorted(history.read().collect()) == [
        (1, 1, "a", first, second, 0),
        (1, 2, "b", second, third, 0),
        (1, 3, "a", third, None, 1),
        (2, 1, None, first, third, 0),
        (2, 2, "c", third, None, 1),
        (3, 1, "a", first, None, 1),
        (4, 1, None, second, None, 1),
    ]
    assert dict(history.as_of(second).select("id", "kind").collect()) == {
        1: "b",
        2: None,
        3: "a",
        4: None,
    }
    with pytest.raises(ValueError, match="already holds"):
        history.merge(snapshots[first], first)


def test_account_history_is_idempotent_on_dirty_data(spark, tmp_path):
    raw_dir = write_raw_tables(tmp_path / "raw", odd_rows.TABLES)
    for _ in range(2):
        history = jobs.dim_account_history(spark, raw_dir, str(tmp_path / "out"))
        assert_same_rows(history, ExpectedResults(raw_dir)["dim_account_history"])


def test_psi_matches_reference_with_explicit_bin_edges(spark, like_a_cluster):
    rng = np.random.default_rng(0)
    base = np.sort(rng.poisson(2, 103))
    recent = rng.poisson(3, 40) - 0.5 * rng.integers(2, size=40)
    edges = base[[math.ceil(k * len(base) / 10) - 1 for k in range(1, 10)]]
    base_hist, recent_hist = (
        np.bincount(np.searchsorted(edges, values), minlength=10)
        for values in (base, recent)
    )
    b, r = (
        (counts[base_hist + recent_hist > 0] + 0.5) / (counts.sum() + 0.5)
        for counts in (base_hist, recent_hist)
    )

    rows = [(True, float(x), 1.0, None) for x in base] + [
        (False, x + 1e-8, None, None) for x in recent
    ]
    df = create_small_df(spark, rows, "early boolean, x double, y double, z double")
    assert sorted(
        population_stability_index(df, ["x", "y", "z"], "early").collect()
    ) == [
        ("x", 103, 40, pytest.approx(((r - b) * np.log(r / b)).sum())),
        ("y", 103, 0, None),
        ("z", 0, 0, None),
    ]
