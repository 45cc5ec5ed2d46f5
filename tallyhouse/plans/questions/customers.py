"""Queries on account holder demographics and behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.banding import Bands
from tallyhouse.functions.expressions import case_when, named_columns, translate
from tallyhouse.functions.measures import (
    sum_in_millions,
    clip_at_zero,
    percent,
    percent_where,
    percent_of_total,
)
from tallyhouse.plans.tables import Tables

_PCT_WITH_LOAN = percent_where("has_loan = 1")
_PCT_WITH_CARD = percent_where("best_card_type <> 'none'")
_SHARE_OF_ACCOUNTS = percent_of_total("count(*)")

# Profiles by the number of months in overdraft.
OVERDRAFT_PROFILES = Bands(
    {
        "= 0": "0-jamais à découvert",
        "<= 2": "1-accidentel (1-2 mois)",
        "<= 6": "2-récurrent (3-6 mois)",
    },
    "3-chronique (7 mois ou plus)",
)

# Segments in order of precedence: risk comes before wealth, age and activity.
PREMIUM_SEGMENT = "1-Premium (solde >= 80 k)"
_SEGMENT = case_when(
    {
        "overdrafts >= 3": "5-À surveiller (découvert récurrent)",
        "balance >= 80000": PREMIUM_SEGMENT,
        "owner_age >= 60": "4-Seniors (60 ans et +)",
        "activity >= 8": "2-Actifs (8 opérations/mois et +, top 10 %)",
    },
    "3-Courants",
)

# Display labels for standing order purposes.
_ORDER_PURPOSE_LABELS = {
    "household_payment": "Loyer, énergie, charges (SIPO)",
    "loan_repayment": "Remboursement de prêt",
    "insurance": "Assurance",
    "leasing": "Leasing",
}

# Query each client's position from the persisted tables. Every input is reduced to one row per key before
# joining, so duplicate account roles, multiple cards and multiple loans do not cause join fan-out.
CLIENT_POSITIONS_SQL = """
WITH rights AS (
    SELECT DISTINCT client_key, account_key, role FROM bridge_account_client
), movements AS (
    SELECT account_key, count(*) AS n_tx FROM fact_transaction GROUP BY account_key
), loans AS (
    SELECT account_key, sum(amount) AS amount FROM fact_loan GROUP BY account_key
), balances AS (
    SELECT account_key, closing_balance FROM fact_account_month WHERE year_month = '{last_month}'
), holdings AS (
    SELECT client_key, count_if(role = 'owner') AS n_owned, count_if(role = 'disponent') AS n_shared,
           sum(n_tx) FILTER (WHERE role = 'owner') AS n_tx,
           sum(amount) FILTER (WHERE role = 'owner') AS amount_lent,
           sum(closing_balance) FILTER (WHERE role = 'owner') AS deposits
    FROM rights
    LEFT JOIN movements USING (account_key)
    LEFT JOIN loans USING (account_key)
    LEFT JOIN balances USING (account_key)
    GROUP BY client_key
), cards AS (
    SELECT client_key, count(*) AS n_cards FROM dim_card GROUP BY client_key
)
SELECT client_key, region, coalesce(n_owned, 0) AS n_owned, coalesce(n_shared, 0) AS n_shared,
       coalesce(n_cards, 0) AS n_cards, coalesce(n_tx, 0) AS n_tx, coalesce(amount_lent, 0) AS amount_lent, deposits
FROM dim_client
LEFT JOIN dim_district USING (district_key)
LEFT JOIN holdings USING (client_key)
LEFT JOIN cards USING (client_key)
"""


def _aggregate_by_account(
    tables: Tables, df: DataFrame, **aggregates: str
) -> DataFrame:
    """Pre-aggregate by account, then join the account dimension."""
    return (
        df.groupBy("account_key")
        .agg(*named_columns(**aggregates))
        .join(tables["dim_account"], "account_key")
    )


def owner_profile(tables: Tables) -> DataFrame:
    """Compute the share of female owners, card and loan penetration, and mean balance by owner age band."""
    return (
        tables.closing_balances()
        .join(
            tables["dim_account"].where("owner_client_key IS NOT NULL"), "account_key"
        )
        .groupBy(*named_columns(tranche_age="owner_age_band"))
        .agg(
            *named_columns(
                comptes="count(*)",
                pct_femmes=percent_where("owner_gender = 'F'"),
                pct_avec_carte=_PCT_WITH_CARD,
                pct_avec_pret=_PCT_WITH_LOAN,
            ),
            F.avg("closing_balance").alias(f"solde_moyen_{tables.period.last_year}"),
        )
    )


def regions(tables: Tables) -> DataFrame:
    """Aggregate accounts and deposits by region, with account-weighted district salary and unemployment."""
    return (
        tables.closing_balances()
        .join(tables.accounts(), "account_key")
        .join(tables["dim_district"], "district_key")
        .groupBy("region")
        .agg(
            *named_columns(
                comptes="count(*)",
                part_comptes_pct=_SHARE_OF_ACCOUNTS,
                encours_m=sum_in_millions("closing_balance"),
                part_encours_pct=percent_of_total("sum(closing_balance)"),
                solde_moyen="avg(closing_balance)",
                salaire_moyen_district="avg(avg_salary)",
                chomage_1996_pct="avg(unemployment_1996)",
            )
        )
    )


def dormant_accounts(tables: Tables) -> DataFrame:
    """Group accounts by latest transaction date: the final quarter, the previous quarter or earlier."""
    year = tables.period.last_year
    status_bands = Bands(
        {
            f">= {year}1001": f"Actif (opération depuis oct. {year})",
            f">= {year}0701": f"Ralenti (dernière opération juil.-sept. {year})",
        },
        f"Dormant (aucune opération depuis juil. {year})",
    )
    return (
        _aggregate_by_account(
            tables, tables.activity(), latest="max(date_key)", movements="count(*)"
        )
        .groupBy(*named_columns(statut=status_bands.label("latest")))
        .agg(
            *named_columns(
                comptes="count(*)",
                part_pct=_SHARE_OF_ACCOUNTS,
                transactions_moyennes="avg(movements)",
                pct_avec_pret=_PCT_WITH_LOAN,
                pct_avec_carte=_PCT_WITH_CARD,
            )
        )
    )


def overdraft_profile(tables: Tables) -> DataFrame:
    """Group accounts by the number of months in overdraft."""
    return (
        _aggregate_by_account(
            tables,
            tables["fact_account_month"],
            overdrafts="sum(had_overdraft)",
            lowest="min(min_balance)",
        )
        .groupBy(*named_columns(profil=OVERDRAFT_PROFILES.label("overdrafts")))
        .agg(
            *named_columns(
                comptes="count(*)",
                part_pct=_SHARE_OF_ACCOUNTS,
                pire_solde_moyen="avg(lowest)",
                pct_avec_pret=_PCT_WITH_LOAN,
                age_moyen="avg(owner_age)",
            )
        )
    )


def card_usage(tables: Tables) -> DataFrame:
    """Average monthly total, counter and card transaction counts by highest card tier, weighting accounts equally."""
    monthly_averages_df = _aggregate_by_account(
        tables,
        tables["fact_account_month"],
        overall="avg(n_tx)",
        counter="avg(n_cash_tx)",
        card="avg(n_card_tx)",
    )
    return monthly_averages_df.groupBy(*named_columns(carte="best_card_type")).agg(
        *named_columns(
            comptes="count(*)",
            part_comptes_pct=_SHARE_OF_ACCOUNTS,
            tx_par_mois="avg(overall)",
            passages_guichet_par_mois="avg(counter)",
            retraits_carte_par_mois="avg(card)",
            age_moyen="avg(owner_age)",
        )
    )


def account_segments(tables: Tables) -> DataFrame:
    """Group accounts into five segments by final-year overdrafts, closing balance, owner age and activity."""
    accounts_df = _aggregate_by_account(
        tables,
        tables["fact_account_month"].where(
            f"year_month >= '{tables.period.last_year}-01'"
        ),
        balance="max_by(closing_balance, month_end_date_key)",
        activity="avg(n_tx)",
        overdrafts="sum(had_overdraft)",
    )
    return accounts_df.groupBy(*named_columns(segment=_SEGMENT)).agg(
        *named_columns(
            comptes="count(*)",
            part_comptes_pct=_SHARE_OF_ACCOUNTS,
            encours_m=sum_in_millions(clip_at_zero("balance")),
            solde_moyen="avg(balance)",
            tx_par_mois="avg(activity)",
            pct_avec_pret=_PCT_WITH_LOAN,
        )
    )


def standing_orders(tables: Tables) -> DataFrame:
    """Aggregate standing orders by purpose, including the share of all accounts with such an order."""
    by_purpose_df = (
        tables["fact_standing_order"]
        .groupBy(
            *named_columns(
                objet=translate("purpose", _ORDER_PURPOSE_LABELS, "Non précisé")
            )
        )
        .agg(
            *named_columns(
                ordres="count(*)",
                comptes="count(DISTINCT account_key)",
                montant_moyen="avg(amount)",
                total_mensuel_m=sum_in_millions("amount"),
            )
        )
    )
    return by_purpose_df.withColumn(
        "accounts", tables.accounts().selectExpr("count(*)").scalar()
    ).selectExpr(
        "objet",
        "ordres",
        "comptes",
        f"{percent('comptes', 'accounts')} AS pct_des_comptes",
        "montant_moyen",
        "total_mensuel_m",
    )
