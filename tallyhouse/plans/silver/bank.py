"""Cleaning specs for the eight bank tables. Rejections cascade from parent rows to their child rows."""

from __future__ import annotations

from tallyhouse.functions.expressions import all_not_null, flag, is_in, translate
from tallyhouse.functions.parsing import (
    parse_birth_date,
    parse_gender,
    parse_yymmdd,
    trim_whitespace,
)
from tallyhouse.operators.screening import Deduplicate, Require
from tallyhouse.plans.silver import codes
from tallyhouse.plans.silver.cleaning import (
    ACCEPTED,
    ALL_ROWS,
    CleaningSpec,
    Field,
    Fix,
    satisfies_constraints,
)
from tallyhouse.sources.registry import RAW_TABLES

_SYMBOL = trim_whitespace("raw_k_symbol")
_BLANK_SYMBOL = f"{_SYMBOL} = ''"
_UNKNOWN_SYMBOL = f"NOT {is_in(_SYMBOL, ['', *codes.PURPOSES])}"

_DISTRICT_FIELDS = (
    Field("district_id", "bigint", "raw_a1"),
    Field("district_name", "string", "raw_a2"),
    Field("region", "string", f"lower({trim_whitespace('raw_a3')})"),
    Field("inhabitants", "bigint", "number_a4", check="> 0"),
    Field("municipalities_lt_500", "bigint", "number_a5", nullable=True),
    Field("municipalities_500_1999", "bigint", "number_a6", nullable=True),
    Field("municipalities_2000_9999", "bigint", "number_a7", nullable=True),
    Field("municipalities_gt_10000", "bigint", "number_a8", nullable=True),
    Field("cities", "bigint", "number_a9", nullable=True),
    Field(
        "urban_ratio", "double", "number_a10", nullable=True, check="BETWEEN 0 AND 100"
    ),
    Field("avg_salary", "bigint", "number_a11", nullable=True, check="> 0"),
    Field("unemployment_1995", "double", "number_a12", nullable=True),
    Field("unemployment_1996", "double", "number_a13", nullable=True),
    Field("entrepreneurs_per_1000", "bigint", "number_a14", nullable=True),
    Field("crimes_1995", "bigint", "number_a15", nullable=True),
    Field("crimes_1996", "bigint", "number_a16", nullable=True),
)
DISTRICT = CleaningSpec(
    "silver_district",
    RAW_TABLES["district"],
    _DISTRICT_FIELDS,
    numbers=[f"a{position}" for position in range(4, 17)],
    rules=[
        Require(
            "D_BAD",
            "impossible population, urban share or salary",
            satisfies_constraints(_DISTRICT_FIELDS),
        )
    ],
    fixes=[
        Fix(
            "D01",
            "'?' in a 1995 measure became null",
            ["raw_a12 = '?'", "raw_a15 = '?'"],
            ALL_ROWS,
        )
    ],
)

_ACCOUNT_FIELDS = (
    Field("account_id", "bigint", "raw_account_id"),
    Field("district_id", "bigint", "raw_district_id"),
    Field(
        "statement_frequency", "string", translate("raw_frequency", codes.FREQUENCIES)
    ),
    Field("opened_on", "date", parse_yymmdd("raw_open_date")),
)
ACCOUNT = CleaningSpec(
    "silver_account",
    RAW_TABLES["account"],
    _ACCOUNT_FIELDS,
    parents={"district_id": DISTRICT.name},
    rules=[
        Require(
            "A_BAD",
            "bad opening date, frequency or district",
            satisfies_constraints(_ACCOUNT_FIELDS, "known_district_id"),
        )
    ],
    fixes=[
        Fix("A01", "opening date read from yymmdd"),
        Fix("A02", "statement frequency translated"),
    ],
)

_CLIENT_FIELDS = (
    Field("client_id", "bigint", "raw_client_id"),
    Field("district_id", "bigint", "raw_district_id"),
    Field("birth_date", "date", parse_birth_date("raw_birth_number")),
    Field("gender", "string", parse_gender("raw_birth_number"), check="IN ('F', 'M')"),
)
CLIENT = CleaningSpec(
    "silver_client",
    RAW_TABLES["client"],
    _CLIENT_FIELDS,
    parents={"district_id": DISTRICT.name},
    rules=[
        Require(
            "C_BAD",
            "bad birth number or district",
            satisfies_constraints(_CLIENT_FIELDS, "known_district_id"),
        )
    ],
    fixes=[Fix("C01", "birth number split into birth date and gender")],
)

_DISPOSITION_FIELDS = (
    Field("disp_id", "bigint", "raw_disp_id"),
    Field("client_id", "bigint", "raw_client_id"),
    Field("account_id", "bigint", "raw_account_id"),
    Field(
        "disp_type", "string", "lower(raw_disp_type)", check="IN ('owner', 'disponent')"
    ),
)
DISPOSITION = CleaningSpec(
    "silver_disposition",
    RAW_TABLES["disp"],
    _DISPOSITION_FIELDS,
    parents={"client_id": CLIENT.name, "account_id": ACCOUNT.name},
    rules=[
        Require(
            "DP_FK",
            "unknown client, account or role",
            satisfies_constraints(
                _DISPOSITION_FIELDS, "known_client_id", "known_account_id"
            ),
        )
    ],
)

_CARD_FIELDS = (
    Field("card_id", "bigint", "raw_card_id"),
    Field("disp_id", "bigint", "raw_disp_id"),
    Field("card_type", "string", "raw_card_type", check=f"IN {codes.CARD_TYPES}"),
    Field("issued_on", "date", parse_yymmdd("raw_issued")),
)
CARD = CleaningSpec(
    "silver_card",
    RAW_TABLES["card"],
    _CARD_FIELDS,
    parents={"disp_id": DISPOSITION.name},
    rules=[
        Require(
            "CA_BAD",
            "bad issue date, card type or disposition",
            satisfies_constraints(_CARD_FIELDS, "known_disp_id"),
        )
    ],
    fixes=[Fix("CA01", "issue date read from yymmdd, without its time")],
)

_LOAN_FIELDS = (
    Field("loan_id", "bigint", "raw_loan_id"),
    Field("account_id", "bigint", "raw_account_id"),
    Field("granted_on", "date", parse_yymmdd("raw_loan_date")),
    Field("amount", "bigint", "number_amount", check="> 0"),
    Field("duration_months", "int", "number_duration", check="IN (12, 24, 36, 48, 60)"),
    Field("monthly_payment", "double", "number_payments", check="> 0"),
    Field(
        "status_code", "string", "raw_status", check=f"IN {tuple(codes.LOAN_STATUSES)}"
    ),
    Field("status_label", "string", translate("raw_status", codes.LOAN_STATUSES)),
    Field("is_default", "int", flag(is_in("raw_status", codes.DEFAULT_STATUSES))),
)
LOAN = CleaningSpec(
    "silver_loan",
    RAW_TABLES["loan"],
    _LOAN_FIELDS,
    numbers=["amount", "duration", "payments"],
    parents={"account_id": ACCOUNT.name},
    rules=[
        Require(
            "L_BAD",
            "bad date, terms, status or account",
            satisfies_constraints(_LOAN_FIELDS, "known_account_id"),
        )
    ],
    fixes=[Fix("L01", "status labelled and defaults flagged")],
)

_STANDING_ORDER_FIELDS = (
    Field("order_id", "bigint", "raw_order_id"),
    Field("account_id", "bigint", "raw_account_id"),
    Field("bank_to", "string", "raw_bank_to"),
    Field("account_to", "string", "raw_account_to"),
    Field("amount", "double", "number_amount", check="> 0"),
    Field("purpose", "string", translate(_SYMBOL, codes.PURPOSES, "unspecified")),
)
STANDING_ORDER = CleaningSpec(
    "silver_standing_order",
    RAW_TABLES["order"],
    _STANDING_ORDER_FIELDS,
    numbers=["amount"],
    parents={"account_id": ACCOUNT.name},
    rules=[
        Require(
            "O_BAD",
            "bad amount or account",
            satisfies_constraints(_STANDING_ORDER_FIELDS, "known_account_id"),
        )
    ],
    fixes=[
        Fix("O01", "blank purpose became 'unspecified'", [_BLANK_SYMBOL], ALL_ROWS),
        Fix("O02", "unknown purpose became 'unspecified'", [_UNKNOWN_SYMBOL], ALL_ROWS),
    ],
)

_DIRECTION = translate("raw_trans_type", codes.DIRECTIONS)
_INTEREST = translate(_SYMBOL, {"UROK": codes.INTEREST_OPERATION})
UNKNOWN_OPERATION = Require("T_OP", "unknown operation", "operation IS NOT NULL")
_DEDUPLICATED_FILTER = f"{ACCEPTED} OR rule_id = '{UNKNOWN_OPERATION.rule_id}'"
TRANSACTION = CleaningSpec(
    "silver_transaction",
    RAW_TABLES["trans"],
    (
        Field("trans_id", "bigint", "raw_trans_id"),
        Field("account_id", "bigint", "raw_account_id"),
        Field("tx_date", "date", parse_yymmdd("raw_trans_date")),
        Field("direction", "string", _DIRECTION, check="IN ('credit', 'debit')"),
        Field(
            "operation",
            "string",
            f"coalesce({translate('raw_operation', codes.OPERATIONS)}, {_INTEREST})",
        ),
        Field(
            "category", "string", translate(_SYMBOL, codes.PURPOSES, codes.NO_CATEGORY)
        ),
        Field("amount", "double", "number_amount", check=">= 0"),
        Field(
            "signed_amount",
            "double",
            f"if({_DIRECTION} = 'credit', number_amount, 0 - number_amount)",
        ),
        Field("balance_after", "double", "number_balance"),
        Field("counterpart_bank", "string", "nullif(raw_bank, '')", nullable=True),
        Field(
            "counterpart_account", "string", "nullif(raw_account, '')", nullable=True
        ),
        Field("is_zero_amount", "int", flag("number_amount = 0")),
        Field("is_negative_balance", "int", flag("number_balance < 0")),
    ),
    numbers=["amount", "balance"],
    for_rules=[Field("row_id", "bigint", "raw_row_id")],
    spread_by=["row_id"],
    parents={"account_id": ACCOUNT.name},
    rules=[
        Require(
            "T_BAD",
            "bad id, date, account, type, amount or balance",
            f"known_account_id AND amount >= 0 AND {all_not_null('trans_id', 'tx_date', 'direction', 'balance_after')}",
        ),
        Deduplicate(
            "T_DUP",
            "an earlier row has this trans_id",
            key=["trans_id"],
            arrival="row_id",
            is_id=True,
        ),
        UNKNOWN_OPERATION,
    ],
    fixes=[
        Fix(
            "T01",
            "type VYBER read as a debit",
            ["raw_trans_type = 'VYBER'"],
            _DEDUPLICATED_FILTER,
        ),
        Fix(
            "T02", "blank purpose became 'none'", [_BLANK_SYMBOL], _DEDUPLICATED_FILTER
        ),
        Fix(
            "T03",
            "interest given the operation 'interest_credit'",
            ["operation = 'interest_credit'"],
        ),
        Fix(
            "T04",
            "empty counterpart became null",
            ["counterpart_bank IS NULL OR counterpart_account IS NULL"],
        ),
        Fix("T05", "zero amount kept and flagged", ["is_zero_amount = 1"]),
        Fix("T06", "negative balance kept and flagged", ["is_negative_balance = 1"]),
        Fix("T07", "date read from yymmdd"),
        Fix("T10", "unknown purpose became 'none'", [_UNKNOWN_SYMBOL]),
    ],
)

# These fixes are counted on the written transactions, after ledger sequencing.
LEDGER_FIXES = (
    Fix("T08", "order within the day recovered from the balances", among=ALL_ROWS),
    Fix(
        "T09", "break in the balance chain flagged", ["balance_chain_ok = 0"], ALL_ROWS
    ),
)
