"""The dimension tables of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import date_key, elapsed_units, year_month
from tallyhouse.functions.expressions import (
    case_when,
    flag,
    literal,
    named_columns,
    is_in,
    translate,
)
from tallyhouse.plans.gold import bands
from tallyhouse.plans.silver.codes import CARD_TYPES
from tallyhouse.plans.tables import Tables

DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = DAYS_PER_YEAR / 12

TX_TYPE_COLUMNS = ["operation", "category", "direction"]
CHANNEL = case_when(
    {
        is_in("category", [*bands.CHARGES, "interest_credited"]): bands.INTERNAL,
        is_in("operation", bands.CASH_OPERATIONS): bands.COUNTER,
        "operation = 'card_withdrawal'": bands.CARD,
    },
    bands.TRANSFER,
)


def dim_date(tables: Tables) -> DataFrame:
    """Build the date dimension with one row per day of the reporting period."""
    first_day = tables.period.first_day
    last_day = tables.period.last_day
    offsets_df = tables.spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    dates_df = offsets_df.selectExpr(
        f"date_add({literal(first_day)}, int(id)) AS full_date"
    )
    weekday_expr = "dayofweek(full_date) - 1"
    return dates_df.select(
        *named_columns(
            date_key=date_key("full_date"),
            full_date="full_date",
            year="year(full_date)",
            quarter="quarter(full_date)",
            month="month(full_date)",
            year_month=year_month("full_date"),
            weekday_num=weekday_expr,
            weekday_name=translate(weekday_expr, dict(enumerate(bands.WEEKDAYS))),
            is_weekend=flag(f"{weekday_expr} IN (0, 6)"),
            is_month_end=flag("full_date = last_day(full_date)"),
        )
    )


def dim_hour(tables: Tables) -> DataFrame:
    """Build the hour dimension, mapping each hour of the day to its daypart."""
    hours_df = tables.spark.range(0, 24, numPartitions=1)
    return hours_df.select(
        *named_columns(hour_key="int(id)", daypart=bands.DAYPART.label("id"))
    )


def dim_district(tables: Tables) -> DataFrame:
    """Build the district dimension with crime rate, size, salary quartile and unemployment band.

    The number of districts doesn't grow with data volume, so an unpartitioned window is safe for the quartiles.
    """
    return tables["silver_district"].selectExpr(
        "district_id AS district_key",
        "district_name",
        "region",
        "inhabitants",
        "cities",
        "urban_ratio",
        "avg_salary",
        "unemployment_1995",
        "unemployment_1996",
        "entrepreneurs_per_1000",
        "crimes_1995",
        "crimes_1996",
        "round(1000D * crimes_1996 / inhabitants, 1) AS crimes_per_1000_1996",
        f"{bands.DISTRICT_SIZE.label('inhabitants')} AS size_class",
        "ntile(4) OVER (ORDER BY avg_salary NULLS FIRST, district_id) AS salary_quartile",
        f"{bands.UNEMPLOYMENT.label('unemployment_1996')} AS unemployment_band",
    )


def dim_client(tables: Tables) -> DataFrame:
    """Build the client dimension with ages as of the last day of the reporting period."""
    age_expr = elapsed_units(
        "birth_date", literal(tables.period.last_day), DAYS_PER_YEAR
    )
    return tables["silver_client"].selectExpr(
        "client_id AS client_key",
        "gender",
        "birth_date",
        f"{age_expr} AS age_at_ref",
        f"{bands.CLIENT_AGE.label(age_expr)} AS age_band",
        "district_id AS district_key",
    )


def bridge_account_client(tables: Tables) -> DataFrame:
    """Build the account-client bridge table with each client's role on the account."""
    return tables["silver_disposition"].selectExpr(
        "disp_id",
        "account_id AS account_key",
        "client_id AS client_key",
        "disp_type AS role",
    )


def dim_card(tables: Tables) -> DataFrame:
    """Build the card dimension with account, cardholder and cardholder role."""
    return (
        tables["silver_card"]
        .join(tables["silver_disposition"], "disp_id")
        .selectExpr(
            "card_id AS card_key",
            "card_type",
            "issued_on",
            f"{date_key('issued_on')} AS issued_date_key",
            "account_id AS account_key",
            "client_id AS client_key",
            "disp_type AS holder_role",
        )
    )


def account_openings(tables: Tables) -> DataFrame:
    """Return the `dim_account` columns that depend only on `silver_account`."""
    return tables["silver_account"].selectExpr(
        "account_id AS account_key",
        "district_id AS district_key",
        "statement_frequency",
        "opened_on",
        f"{date_key('opened_on')} AS opened_date_key",
        "year(opened_on) AS opening_year",
        f"{elapsed_units('opened_on', literal(tables.period.last_day), DAYS_PER_MONTH)} AS tenure_months_at_ref",
    )


def dim_account(tables: Tables) -> DataFrame:
    """Build the account dimension with tenure, owner, co-holder count, loan flag and highest card tier.

    Each joined table is first aggregated to one row per account. This prevents fan-out from multiple
    owners, loans or cards, and lets Catalyst eliminate joins whose columns are not used downstream.
    """
    owner_expr = "min_by({}, disp_id) FILTER (WHERE role = 'owner')".format
    holders_df = (
        tables["bridge_account_client"]
        .join(tables["dim_client"], "client_key")
        .groupBy("account_key")
        .agg(
            *named_columns(
                owner_client_key=owner_expr("client_key"),
                owner_is_woman=owner_expr("gender = 'F'"),
                owner_age=owner_expr("age_at_ref"),
                disponents="count_if(role = 'disponent')",
            )
        )
    )
    loan_counts_df = (
        tables["silver_loan"]
        .groupBy(*named_columns(account_key="account_id"))
        .agg(*named_columns(loans="count(*)"))
    )
    card_types_by_tier = dict(enumerate(CARD_TYPES))
    card_tier_expr = translate(
        "card_type", {card_type: tier for tier, card_type in card_types_by_tier.items()}
    )
    card_tiers_df = (
        tables["dim_card"]
        .groupBy("account_key")
        .agg(*named_columns(best_grade=f"max({card_tier_expr})"))
    )

    accounts_df = base_df = account_openings(tables)
    for summary_df in (holders_df, loan_counts_df, card_tiers_df):
        accounts_df = accounts_df.join(summary_df, "account_key", "left")
    return accounts_df.selectExpr(
        *base_df.columns,
        "owner_client_key",
        "CASE owner_is_woman WHEN true THEN 'F' WHEN false THEN 'M' END AS owner_gender",
        f"if(owner_age IS NULL, NULL, {bands.CLIENT_AGE.label('owner_age')}) AS owner_age_band",
        "owner_age",
        "coalesce(disponents, 0) AS n_disponents",
        f"{flag('loans > 0')} AS has_loan",
        f"{translate('best_grade', card_types_by_tier, 'none')} AS best_card_type",
    )


def dim_tx_type(tables: Tables) -> DataFrame:
    """Build the dimension of observed transaction types, with channel and purpose. The code lists allow at most 108."""
    tx_types_df = tables.movements().select(*TX_TYPE_COLUMNS).distinct()
    return tx_types_df.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(TX_TYPE_COLUMNS)}) AS tx_type_key",
        *TX_TYPE_COLUMNS,
        f"{CHANNEL} AS channel",
        f"{translate('category', bands.TRANSACTION_PURPOSES, bands.OTHER_PURPOSE)} AS purpose",
    )
