"""Cleaning specs for the three standalone extracts: card payments, credit applications and marketing contacts."""

from __future__ import annotations

from tallyhouse.functions.expressions import flag, translate
from tallyhouse.functions.parsing import parse_yes_no
from tallyhouse.operators.screening import Deduplicate, Require
from tallyhouse.plans.silver import codes
from tallyhouse.plans.silver.cleaning import (
    ALL_ROWS,
    CleaningSpec,
    Field,
    Fix,
    satisfies_constraints,
)
from tallyhouse.sources.registry import PCA_COLUMNS, RAW_TABLES

_PAYMENT_FIELDS = (
    Field("tx_id", "bigint", "raw_row_id"),
    Field("time_s", "bigint", "number_time_offset"),
    Field("day_index", "bigint", "floor(bigint(number_time_offset) / 86400)"),
    Field(
        "hour_of_day",
        "int",
        "pmod(bigint(number_time_offset), 86400) DIV 3600",
        check="BETWEEN 0 AND 23",
    ),
    Field("amount", "double", "number_amount", check=">= 0"),
    Field("is_zero_amount", "int", flag("number_amount = 0")),
    Field(
        "is_fraud",
        "int",
        translate("number_class_label", {0.0: 0, 1.0: 1}),
        check="IN (0, 1)",
    ),
    *(Field(component, "double", f"number_{component}") for component in PCA_COLUMNS),
)
VALID_PAYMENT = Require(
    "F_BAD",
    "a field is not a number, or a bad amount or label",
    satisfies_constraints(_PAYMENT_FIELDS),
)
# Payments have no natural key, so deduplicate on all 31 parsed values, regardless of source formatting.
PAYMENT_DEDUP_RULE = Deduplicate(
    "F_DUP",
    "an earlier row has the same values",
    key=["exact_time", "amount", *PCA_COLUMNS, "is_fraud"],
    arrival="tx_id",
)
CARD_PAYMENT = CleaningSpec(
    "silver_card_tx",
    RAW_TABLES["card_tx"],
    _PAYMENT_FIELDS,
    numbers=["time_offset", *PCA_COLUMNS, "amount", "class_label"],
    for_rules=[Field("exact_time", "double", "number_time_offset")],
    rules=[VALID_PAYMENT, PAYMENT_DEDUP_RULE],
    fixes=[
        Fix(
            "F01",
            "exact repeat quarantined",
            among=f"rule_id = '{PAYMENT_DEDUP_RULE.rule_id}'",
        ),
        Fix("F02", "day and hour derived from the time offset"),
        Fix("F03", "zero amount kept and flagged", ["is_zero_amount = 1"]),
    ],
)

# A misspelled job title in the credit source, and its correction.
_JOB_TYPO = "mangement self-employed"
_JOB_REPAIRED = "management / self-employed"

_APPLICATION_FIELDS = (
    Field("application_id", "bigint", "raw_row_id"),
    Field("checking_balance", "string", "raw_checking_balance"),
    Field("duration_months", "bigint", "number_months_loan_duration"),
    Field("credit_history", "string", "raw_credit_history"),
    Field("purpose", "string", "raw_purpose"),
    Field("amount_dm", "bigint", "number_amount", check="> 0"),
    Field("savings_balance", "string", "raw_savings_balance"),
    Field("employment_length", "string", "raw_employment_length"),
    Field("installment_rate", "bigint", "number_installment_rate", nullable=True),
    Field("personal_status", "string", "raw_personal_status"),
    Field("other_debtors", "string", "raw_other_debtors"),
    Field("residence_years", "bigint", "number_residence_history", nullable=True),
    Field("property", "string", "raw_property"),
    Field("age", "bigint", "number_age", check="BETWEEN 18 AND 100"),
    Field("other_installment_plans", "string", "raw_installment_plan"),
    Field("housing", "string", "raw_housing"),
    Field("existing_credits", "bigint", "number_existing_credits", nullable=True),
    Field("dependents", "bigint", "number_dependents", nullable=True),
    Field("has_telephone", "int", flag("raw_telephone = 'yes'")),
    Field("foreign_worker", "int", flag("raw_foreign_worker = 'yes'")),
    Field("job", "string", f"if(raw_job = '{_JOB_TYPO}', '{_JOB_REPAIRED}', raw_job)"),
    Field(
        "is_default",
        "int",
        translate("number_default_code", {1.0: 0, 2.0: 1}),
        check="IN (0, 1)",
    ),
)
CREDIT_APPLICATION = CleaningSpec(
    "silver_credit_application",
    RAW_TABLES["credit"],
    _APPLICATION_FIELDS,
    numbers=[
        "months_loan_duration",
        "amount",
        "installment_rate",
        "residence_history",
        "age",
        "existing_credits",
        "default_code",
        "dependents",
    ],
    rules=[
        Require(
            "G_BAD",
            "bad duration, amount, age or outcome",
            satisfies_constraints(_APPLICATION_FIELDS),
        )
    ],
    fixes=[
        Fix(
            "G01", "misspelt job title repaired", [f"raw_job = '{_JOB_TYPO}'"], ALL_ROWS
        ),
        Fix("G02", "outcome recoded from 1 and 2 to 0 and 1"),
        Fix(
            "G03",
            "'unknown' checking balance kept as a category",
            ["checking_balance = 'unknown'"],
        ),
    ],
)

# The campaign source uses the sentinel value 999 for prospects with no previous contact.
_DAYS_SINCE_LAST_CONTACT = "nullif(bigint(number_pdays), 999)"
_COLUMNS_WITH_UNKNOWNS = (
    "job",
    "marital",
    "education",
    "in_default",
    "housing",
    "loan",
)
_ECONOMIC_INDICATORS = (
    "emp_var_rate",
    "cons_price_idx",
    "cons_conf_idx",
    "euribor3m",
    "nr_employed",
)
_MONTH_NUMBERS = {name: month for month, name in enumerate(codes.MONTH_NAMES, start=1)}

_CONTACT_FIELDS = (
    Field("contact_id", "bigint", "raw_row_id"),
    Field("age", "bigint", "number_age"),
    Field("job", "string", "nullif(raw_job, 'unknown')", nullable=True),
    Field("marital_status", "string", "nullif(raw_marital, 'unknown')", nullable=True),
    Field("education", "string", "nullif(raw_education, 'unknown')", nullable=True),
    Field("has_credit_default", "int", parse_yes_no("raw_in_default"), nullable=True),
    Field("has_housing_loan", "int", parse_yes_no("raw_housing"), nullable=True),
    Field("has_personal_loan", "int", parse_yes_no("raw_loan"), nullable=True),
    Field("contact_channel", "string", "raw_contact"),
    Field("contact_month", "int", translate("raw_month_name", _MONTH_NUMBERS)),
    Field("contact_weekday", "string", "raw_day_of_week"),
    Field("call_duration_s", "bigint", "number_duration"),
    Field("campaign_contacts", "bigint", "number_campaign"),
    Field(
        "days_since_prev_campaign", "bigint", _DAYS_SINCE_LAST_CONTACT, nullable=True
    ),
    Field("previous_contacts", "bigint", "number_previous"),
    Field("previous_outcome", "string", "raw_poutcome"),
    *(
        Field(indicator, "double", f"number_{indicator}")
        for indicator in _ECONOMIC_INDICATORS
    ),
    Field("subscribed", "int", parse_yes_no("raw_y"), check="IN (0, 1)"),
)
MARKETING_CONTACT = CleaningSpec(
    "silver_marketing_contact",
    RAW_TABLES["contact"],
    _CONTACT_FIELDS,
    numbers=["age", "duration", "campaign", "pdays", "previous", *_ECONOMIC_INDICATORS],
    for_rules=[Field("pdays", "double", "number_pdays")],
    rules=[
        Require(
            "M_BAD",
            "a measure is not a number, or a bad month or outcome",
            satisfies_constraints(_CONTACT_FIELDS, "pdays IS NOT NULL"),
        )
    ],
    fixes=[
        Fix(
            "M01",
            "'unknown' became null",
            [f"raw_{column} = 'unknown'" for column in _COLUMNS_WITH_UNKNOWNS],
        ),
        Fix(
            "M02",
            "the code for 'never called' became null",
            ["days_since_prev_campaign IS NULL"],
        ),
        Fix("M03", "month name became its number"),
        Fix("M04", "call length renamed, as it is known only after the call"),
    ],
)
