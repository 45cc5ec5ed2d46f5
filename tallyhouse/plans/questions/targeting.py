"""Queries for credit scoring and marketing campaign targeting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.banding import Bands
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.measures import percent_where
from tallyhouse.operators.profiling import information_values, outcome_rates
from tallyhouse.plans.tables import Tables

# Standard scorecard thresholds for information value (IV).
IV_STRENGTH_BANDS = Bands(
    {"< 0.02": "inutile", "< 0.1": "faible", "< 0.3": "moyenne", "< 0.5": "forte"},
    "très forte",
)

# Candidate scorecard variables, keyed by display label.
SCORECARD_VARIABLES = {
    "Compte courant": "checking_balance",
    "Historique de crédit": "credit_history",
    "Épargne": "savings_balance",
    "Objet du crédit": "purpose",
    "Durée": "duration_band",
    "Montant": "amount_band",
    "Ancienneté emploi": "employment_length",
    "Logement": "housing",
    "Âge": "age_band",
    "Biens": "property",
    "Autres crédits": "other_installment_plans",
}

# Minimum sample size per occupation; below this, the conversion rate is too noisy to report.
MIN_CALLS_PER_JOB = 50

_CONVERSION_AGGREGATES = {
    "contacts": "count(*)",
    "souscriptions": "sum(subscribed)",
    "taux_conversion_pct": percent_where("subscribed = 1"),
}


def default_by_profile(tables: Tables) -> DataFrame:
    """Compute credit default rates across seven borrower features."""
    features = {
        "Compte courant": "checking_balance",
        "Historique de crédit": "credit_history",
        "Durée": "duration_band",
        "Montant (DM)": "amount_band",
        "Épargne": "savings_balance",
        "Âge": "age_band",
        "Logement": "housing",
    }
    rates_df = outcome_rates(tables["fact_credit_application"], features, "is_default")
    return rates_df.toDF(
        "variable", "modalite", "dossiers", "defauts", "taux_defaut_pct"
    )


def information_value(tables: Tables) -> DataFrame:
    """Compute the information value and predictive strength band of each scorecard variable."""
    iv_df = information_values(
        tables["fact_credit_application"], SCORECARD_VARIABLES, "is_default"
    )
    return iv_df.select(
        "*", *named_columns(force=IV_STRENGTH_BANDS.label("information_value"))
    )


def conversion_profile(tables: Tables) -> DataFrame:
    """Compute conversion rates overall and by channel, previous campaign outcome, occupation and age."""
    dimensions = {
        "Global": "'tous contacts'",
        "Canal": "contact_channel",
        "Campagne précédente": "previous_outcome",
        "Métier": "job",
        "Tranche d'âge": "age_band",
    }
    rates_df = outcome_rates(tables["fact_marketing_contact"], dimensions, "subscribed")
    filtered_df = rates_df.where(
        f"variable <> 'Métier' OR cases >= {MIN_CALLS_PER_JOB}"
    )
    return filtered_df.toDF("dimension", "modalite", *_CONVERSION_AGGREGATES)


def contact_pressure(tables: Tables) -> DataFrame:
    """Compute conversion rates by contact frequency."""
    return (
        tables["fact_marketing_contact"]
        .groupBy(*named_columns(pression="pressure_band"))
        .agg(*named_columns(**_CONVERSION_AGGREGATES))
    )


def rate_context(tables: Tables) -> DataFrame:
    """Compute conversion rates by the Euribor rate at the time of the call."""
    by_rate = tables["fact_marketing_contact"].groupBy(
        *named_columns(contexte_taux="euribor_band")
    )
    return by_rate.agg(
        *named_columns(**_CONVERSION_AGGREGATES, euribor_moyen="avg(euribor3m)")
    )


def call_duration(tables: Tables) -> DataFrame:
    """Compute conversion rates by call duration. Duration is a strong signal but is only known after the call."""
    return (
        tables["fact_marketing_contact"]
        .groupBy(*named_columns(duree_appel="duration_band"))
        .agg(*named_columns(**_CONVERSION_AGGREGATES))
    )
