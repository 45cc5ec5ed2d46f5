"""Monitor model features for drift from the training distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import year_from_key
from tallyhouse.functions.expressions import literal
from tallyhouse.models import fraud, loans
from tallyhouse.operators.reshaping import union_all
from tallyhouse.operators.stability import population_stability_index
from tallyhouse.plans.tables import Tables
from tallyhouse.session import map_concurrently
from tallyhouse.sources.registry import PCA_COLUMNS


def _fraud_feature_psi(tables: Tables) -> DataFrame:
    split = fraud.split_by_time(tables)
    return population_stability_index(
        split.payments, [*PCA_COLUMNS, "amount"], f"time_s <= {literal(split.cut)}"
    )


def _loan_feature_psi(tables: Tables) -> DataFrame:
    features_with_date = loans.model_features(tables).join(
        tables.loans().select("loan_key", "granted_date_key"), "loan_key"
    )
    return population_stability_index(
        features_with_date,
        loans.INPUTS.numbers,
        f"{year_from_key('granted_date_key')} < {tables.period.last_year}",
    )


def input_stability(tables: Tables) -> DataFrame:
    """Compute each feature's population stability index (PSI): test vs. training payments, and final-year vs.
    earlier loans. A PSI above 0.1 warrants investigation, and above 0.25 the model should be retrained.
    """
    psi_functions = {"fraude": _fraud_feature_psi, "loan_default": _loan_feature_psi}
    return union_all(
        map_concurrently(
            tables.spark,
            lambda name: psi_functions[name](tables).selectExpr(
                f"'{name}' AS modele", "*"
            ),
            psi_functions,
        )
    )
