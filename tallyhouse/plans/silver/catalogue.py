"""Cleaning specs for the eleven silver tables, keyed by raw table name."""

from tallyhouse.plans.silver import bank, extracts

CLEANINGS = {
    spec.raw.name: spec
    for spec in (
        bank.TRANSACTION,
        bank.DISTRICT,
        bank.ACCOUNT,
        bank.CLIENT,
        bank.DISPOSITION,
        bank.CARD,
        bank.LOAN,
        bank.STANDING_ORDER,
        extracts.CARD_PAYMENT,
        extracts.CREDIT_APPLICATION,
        extracts.MARKETING_CONTACT,
    )
}

SILVER_TABLES = {spec.name: spec for spec in CLEANINGS.values()}
