"""Catalogue of the sixteen gold tables, with the builder, primary key, grain and description of each."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.plans.gold import dimensions, facts
from tallyhouse.plans.tables import Tables


class GoldTable(NamedTuple):
    """A gold table definition. `raw` names the source table whose valid rows it maps to one-to-one."""

    build: Callable[[Tables], DataFrame]
    key: Sequence[str]
    grain: str
    description: str
    raw: str | None = None

    @property
    def name(self) -> str:
        """The table name, taken from its `build` function."""
        return self.build.__name__


GOLD_TABLES = {
    table.name: table
    for table in (
        GoldTable(dimensions.dim_date, ["date_key"], "day", "Calendar of the period"),
        GoldTable(
            dimensions.dim_hour, ["hour_key"], "hour of the day", "Hours and dayparts"
        ),
        GoldTable(
            dimensions.dim_district,
            ["district_key"],
            "district",
            "Local economy and its bands",
            "district",
        ),
        GoldTable(
            dimensions.dim_client,
            ["client_key"],
            "client",
            "People, aged at the period's end",
            "client",
        ),
        GoldTable(
            dimensions.bridge_account_client,
            ["disp_id"],
            "disposition",
            "Owners and co-holders",
            "disp",
        ),
        GoldTable(
            dimensions.dim_card,
            ["card_key"],
            "card",
            "Cards with account and holder",
            "card",
        ),
        GoldTable(
            dimensions.dim_account,
            ["account_key"],
            "account",
            "Tenure, owner and products held",
            "account",
        ),
        GoldTable(
            dimensions.dim_tx_type,
            ["tx_type_key"],
            "kind of movement",
            "Channel and purpose of movements",
        ),
        GoldTable(
            facts.fact_transaction,
            ["transaction_key"],
            "movement",
            "Movements in ledger order",
            "trans",
        ),
        GoldTable(
            facts.fact_account_month,
            ["account_key", "year_month"],
            "account and month",
            "Flows and closing balances",
        ),
        GoldTable(
            facts.fact_loan,
            ["loan_key"],
            "loan",
            "Terms, outcome and history before the grant",
            "loan",
        ),
        GoldTable(
            facts.fact_standing_order,
            ["order_key"],
            "standing order",
            "Recurring payments",
            "order",
        ),
        GoldTable(
            facts.fact_card_tx,
            ["transaction_key"],
            "card payment",
            "Time, amount and fraud label",
            "card_tx",
        ),
        GoldTable(
            facts.fact_card_tx_features,
            ["transaction_key"],
            "card payment",
            "The 28 anonymous components",
        ),
        GoldTable(
            facts.fact_credit_application,
            ["application_key"],
            "application",
            "Borrower and outcome",
            "credit",
        ),
        GoldTable(
            facts.fact_marketing_contact,
            ["contact_key"],
            "call",
            "Prospect, context and outcome",
            "contact",
        ),
    )
}
