"""Queries on the loan book and default rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.banding import Bands
from tallyhouse.functions.dates import year_from_key
from tallyhouse.functions.expressions import named_columns, is_in
from tallyhouse.functions.measures import (
    sum_in_millions,
    percent_where,
    percent_of_total,
)
from tallyhouse.operators.profiling import outcome_rates
from tallyhouse.plans.silver.codes import FINISHED_STATUSES
from tallyhouse.plans.tables import Tables

# Bands for the ratio of the monthly payment to the account's mean inflow before origination.
PAYMENT_BURDEN_BANDS = Bands(
    {
        "< 0.10": "1-effort < 10 %",
        "< 0.20": "2-effort 10-20 %",
        "< 0.35": "3-effort 20-35 %",
    },
    "4-effort 35 % et plus",
)

_LOAN_DEFAULT_AGGREGATES = {
    "prets": "count(*)",
    "defauts": "sum(is_default)",
    "taux_defaut_pct": percent_where("is_default = 1"),
}


def loan_book(tables: Tables) -> DataFrame:
    """Aggregate loan counts and amounts by status."""
    return (
        tables.loans()
        .groupBy(*named_columns(statut="status_code", libelle="status_label"))
        .agg(
            *named_columns(
                prets="count(*)",
                part_prets_pct=percent_of_total("count(*)"),
                montant_m=sum_in_millions("amount"),
                part_montant_pct=percent_of_total(sum_in_millions("amount")),
                montant_moyen="avg(amount)",
                duree_moyenne_mois="avg(duration_months)",
            )
        )
    )


def default_factors(tables: Tables) -> DataFrame:
    """Compute default rates by amount, duration, owner age and district unemployment."""
    loans_df = (
        tables.loans()
        .join(tables["dim_account"], "account_key")
        .join(tables["dim_district"], "district_key")
    )
    factors = {
        "Montant": "amount_band",
        "Durée": "concat(duration_months, ' mois')",
        "Âge": "owner_age_band",
        "Chômage du district": "unemployment_band",
    }
    return outcome_rates(loans_df, factors, "is_default").toDF(
        "dimension", "modalite", *_LOAN_DEFAULT_AGGREGATES
    )


def loan_vintages(tables: Tables) -> DataFrame:
    """Compute default rates by origination year. Recent vintages understate defaults as their loans are still active."""
    return (
        tables.loans()
        .where(tables.period.covers("granted_date_key"))
        .groupBy(*named_columns(annee_octroi=year_from_key("granted_date_key")))
        .agg(
            *named_columns(
                **_LOAN_DEFAULT_AGGREGATES,
                pct_encore_en_cours=percent_where(
                    f"NOT {is_in('status_code', FINISHED_STATUSES)}"
                ),
                montant_moyen="avg(amount)",
            )
        )
    )


def pre_grant_warnings(tables: Tables) -> DataFrame:
    """Compute default rates by payment burden, with mean pre-origination balance and months in overdraft."""
    return (
        tables["fact_loan"]
        .where("payment_to_inflow_ratio IS NOT NULL")
        .groupBy(
            *named_columns(
                taux_effort=PAYMENT_BURDEN_BANDS.label("payment_to_inflow_ratio")
            )
        )
        .agg(
            *named_columns(
                **_LOAN_DEFAULT_AGGREGATES,
                solde_moyen_avant="avg(pre_avg_balance_6m)",
                mois_decouvert_avant="avg(pre_overdraft_months_6m)",
            )
        )
    )
