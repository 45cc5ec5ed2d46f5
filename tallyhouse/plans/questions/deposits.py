"""Queries on the bank's size, deposits and cash flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    month_from_key,
    month_index_from_key,
    year_from_key,
    month_index,
)
from tallyhouse.functions.expressions import case_when, literal, named_columns
from tallyhouse.functions.measures import (
    mean_where,
    sum_in_millions,
    clip_at_zero,
    percent,
    percent_where,
    equal_in_cents,
    percent_of_total,
    sum_where,
)
from tallyhouse.operators.ordering import with_rank
from tallyhouse.operators.reshaping import union_all
from tallyhouse.plans.gold import bands
from tallyhouse.plans.tables import Tables


def _compute_indicators(df: DataFrame, *indicators: tuple[str, str, str]) -> DataFrame:
    """Return one row per (label, aggregate expression, unit) indicator, computed in a single pass over `df`."""
    structs_sql = ", ".join(
        f"struct({literal(label)} AS indicateur, double({aggregate}) AS valeur, {literal(unit)} AS unite)"
        for label, aggregate, unit in indicators
    )
    return df.agg(*named_columns(entries=f"array({structs_sql})")).selectExpr(
        "inline(entries)"
    )


def key_figures(tables: Tables) -> DataFrame:
    """Compute nine indicators of the bank's size at the end of the period."""
    closing_date = f"{tables.period.last_day:%d/%m/%Y}"
    return union_all(
        [
            _compute_indicators(
                tables.accounts(), ("Comptes ouverts", "count(*)", "comptes")
            ),
            _compute_indicators(
                tables["dim_client"],
                ("Clients (titulaires + disposants)", "count(*)", "personnes"),
            ),
            _compute_indicators(
                tables.activity(),
                ("Transactions enregistrées", "count(*)", "opérations"),
            ),
            _compute_indicators(
                tables.closing_balances(),
                (
                    f"Encours de dépôts au {closing_date}",
                    sum_in_millions("closing_balance"),
                    "M CZK",
                ),
                (
                    f"Solde moyen par compte au {closing_date}",
                    "avg(closing_balance)",
                    "CZK",
                ),
            ),
            _compute_indicators(
                tables.loans(),
                ("Prêts accordés", "count(*)", "prêts"),
                ("Montant total prêté", sum_in_millions("amount"), "M CZK"),
            ),
            _compute_indicators(
                tables["dim_card"], ("Cartes émises", "count(*)", "cartes")
            ),
            _compute_indicators(
                tables["dim_district"], ("Districts couverts", "count(*)", "districts")
            ),
        ]
    )


def monthly_activity(tables: Tables) -> DataFrame:
    """Aggregate accounts, transactions, cash flows and deposits by month."""
    is_balanced = equal_in_cents("sum(credits)", "sum(debits)")
    return (
        tables["fact_account_month"]
        .groupBy("year_month")
        .agg(
            *named_columns(
                comptes_ouverts="count(*)",
                comptes_actifs="count_if(n_tx > 0)",
                transactions="sum(n_tx)",
                entrees_m=sum_in_millions("credits"),
                sorties_m=sum_in_millions("debits"),
                flux_net_m=f"if({is_balanced}, 0D, {sum_in_millions('credits - debits')})",
                encours_m=sum_in_millions("closing_balance"),
            )
        )
    )


def channel_usage(tables: Tables) -> DataFrame:
    """Aggregate transaction counts and amounts by channel and direction."""
    return (
        tables.activity()
        .groupBy(*named_columns(canal="channel", sens="direction"))
        .agg(
            *named_columns(
                operations="count(*)",
                part_operations_pct=percent_of_total("count(*)"),
                montant_m=sum_in_millions("amount"),
                part_montant_pct=percent_of_total("sum(amount)"),
                montant_moyen="avg(amount)",
            )
        )
    )


def observable_revenue(tables: Tables) -> DataFrame:
    """Compute yearly fees, penalties and interest paid, and the implied interest rate on mean deposits."""
    categories = {
        "fees": "statement_fee",
        "penalties": "overdraft_interest",
        "interest": "interest_credited",
    }
    postings_df = (
        tables.activity()
        .groupBy(*named_columns(annee=year_from_key("date_key")))
        .agg(
            *named_columns(
                **{
                    name: sum_where("amount", f"category = '{code}'")
                    for name, code in categories.items()
                }
            )
        )
    )
    mean_deposits_df = (
        tables["fact_account_month"]
        .groupBy("month_end_date_key")
        .agg(*named_columns(deposits="sum(closing_balance)"))
        .groupBy(*named_columns(annee=year_from_key("month_end_date_key")))
        .agg(*named_columns(stock="sum(deposits) / count(*)"))
    )
    return postings_df.join(mean_deposits_df, "annee").select(
        "annee",
        *named_columns(
            frais_releve_k="fees / 1e3",
            interets_penalite_k="penalties / 1e3",
            interets_verses_k="interest / 1e3",
            encours_moyen_m="stock / 1e6",
            taux_servi_implicite_pct=percent("interest", "stock"),
        ),
    )


def deposit_concentration(tables: Tables) -> DataFrame:
    """Aggregate deposits for the top 1%, next 9% and remaining 90% of accounts, using exact balance ranks."""
    ranked_df = with_rank(
        tables.closing_balances(), [F.desc_nulls_last("closing_balance"), "account_key"]
    )
    segment_expr = case_when(
        {
            "rank * 100 <= out_of": "a-1 % des comptes",
            "rank * 10 <= out_of": "b-10 % des comptes",
        },
        "c-90 % restants",
    )
    deposits_expr = sum_in_millions(clip_at_zero("closing_balance"))
    return ranked_df.groupBy(*named_columns(segment_riche=segment_expr)).agg(
        *named_columns(
            comptes="count(*)",
            encours_m=deposits_expr,
            part_encours_pct=percent_of_total(deposits_expr),
            solde_moyen="avg(closing_balance)",
        )
    )


def opening_cohorts(tables: Tables) -> DataFrame:
    """Compute mean balance and activity 12 and 24 months after opening for each opening-year cohort."""
    age_months = (
        f"{month_index_from_key('month_end_date_key')} - {month_index('opened_on')}"
    )
    return (
        tables["fact_account_month"]
        .join(tables.accounts(), "account_key")
        .groupBy(*named_columns(annee_ouverture="opening_year"))
        .agg(
            *named_columns(
                # Every account in the monthly snapshot has exactly one row in the final month.
                comptes=f"count_if(year_month = {literal(tables.period.last_month)})",
                solde_moyen_12m=mean_where("closing_balance", f"{age_months} = 12"),
                solde_moyen_24m=mean_where("closing_balance", f"{age_months} = 24"),
                tx_mois_12m=mean_where("n_tx", f"{age_months} = 12"),
                tx_mois_24m=mean_where("n_tx", f"{age_months} = 24"),
            )
        )
    )


def seasonality(tables: Tables) -> DataFrame:
    """Compute activity and the share of counter withdrawals by calendar month over the period's `inner_years`."""
    is_counter_withdrawal = (
        f"direction = 'debit' AND channel = {literal(bands.COUNTER)}"
    )
    return (
        tables.activity(tables.period.inner_years)
        .groupBy(*named_columns(mois=month_from_key("date_key")))
        .agg(
            *named_columns(
                operations="count(*)",
                indice_activite_100=percent("count(*)", "avg(count(*)) OVER ()"),
                retraits_guichet=f"count_if({is_counter_withdrawal})",
                sorties_m=sum_in_millions("if(direction = 'debit', amount, 0)"),
                part_retraits_pct=percent_where(is_counter_withdrawal),
            )
        )
    )
