"""Tests for the estimators against independent reference fits, and for invariants of the model output tables."""

import math

import numpy as np
import pandas as pd
import pytest

from tallyhouse.models import jobs
from tallyhouse.models.training import ModelColumns
from tallyhouse.plans.live import LazyTables

INPUTS = ModelColumns("key", "label", numbers=["x", "z"], categories=["kind"])


@pytest.fixture(scope="module")
def cases():
    """Generate samples whose true probability depends on a numeric feature, an interaction term and a category."""
    rng, size = np.random.default_rng(3), 5000
    x, z = rng.integers(-4, 5, (2, size)).astype(float)
    kind = np.where(
        rng.random(size) < 0.02,
        rng.integers(40, size=size).astype(str),
        rng.choice(list("abc"), size),
    )
    true_prob = 1 / (1 + np.exp(1 - 0.3 * x - 0.2 * x * z - (kind == "a")))
    label = (rng.random(size) < true_prob).astype(int)
    return pd.DataFrame(
        {
            "key": range(size),
            "label": label,
            "x": x,
            "z": z,
            "kind": kind,
            "truth": true_prob,
        }
    )


def auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def fit_reference_logistic(design_matrix, labels, weights):
    """Fit an L2-regularized logistic regression with Newton's method; the first column is the intercept."""
    beta = np.zeros(design_matrix.shape[1])
    penalty = np.diag(np.arange(design_matrix.shape[1]) > 0)
    for _ in range(15):
        p = 1 / (1 + np.exp(-design_matrix @ beta))
        hessian = (design_matrix.T * weights * p * (1 - p)) @ design_matrix + penalty
        beta -= np.linalg.solve(
            hessian, design_matrix.T @ (weights * (p - labels)) + penalty @ beta
        )
    return beta


def test_acceptance_policy_is_consistent_with_scores(spark, tiny_dir):
    labels = (
        jobs.credit_scorecard_scores(spark, tiny_dir)
        .orderBy("score", "application_key")
        .toPandas()
        .is_default
    )
    policy = jobs.credit_acceptance_policy(
        spark, tiny_dir, bad_loan_cost=3, refusal_cost=2
    )
    policy = policy.orderBy("taux_acceptation_pct").toPandas()
    accepted_counts = [len(labels) * rate // 100 for rate in range(0, 101, 10)]
    costs = [3 * labels[:n].sum() + 2 * (1 - labels[n:]).sum() for n in accepted_counts]
    assert (policy.dossiers_acceptes.tolist(), policy.cout_total.tolist()) == (
        accepted_counts,
        costs,
    )
    defaults_avoided_pct = [
        100 * labels[n:].sum() / labels.sum() for n in accepted_counts
    ]
    assert policy.defauts_evites_pct.tolist() == pytest.approx(defaults_avoided_pct)
    assert np.flatnonzero(policy.is_optimal).tolist() == [np.argmin(costs)]
