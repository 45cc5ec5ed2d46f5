"""A small bank dataset covering every data quality defect. All rows are synthetic and deliberately corrupted."""

from __future__ import annotations

from tallyhouse.sources.registry import PCA_COLUMNS, RAW_TABLES

SPECIAL_CHARS_TEXT = ' a;b,"c"\\\nd é '


def _rows(name: str, defaults: dict, *overrides: dict) -> list[dict]:
    table = RAW_TABLES[name]
    base_row = {column: 1 if table.is_id(column) else "1" for column in table.columns}
    return [
        base_row | defaults | {table.key: key} | override
        for key, override in enumerate(overrides, start=1)
    ]


def make_transaction(
    row_id: int, trans_id: int, day: str, amount: str, balance: str, **overrides
) -> dict:
    """Build a raw transaction row: a cash deposit on account 1, with any `overrides` applied."""
    fields = {
        "row_id": row_id,
        "trans_id": trans_id,
        "trans_date": day,
        "amount": amount,
        "balance": balance,
    }
    return (
        {"account_id": 1, "trans_type": "PRIJEM", "operation": "VKLAD"}
        | fields
        | overrides
    )


TABLES = {
    "district": _rows(
        "district",
        {"a3": "North", "a4": "100000", "a11": "9000"},
        {"a2": SPECIAL_CHARS_TEXT, "a3": "\xa0ÚSTÍ\t", "a13": "5"},
        {"a12": "?", "a13": None, "a15": "?", "a11": "", "a10": "NA"},
        {"a4": "0.9"},
        {"a10": "100.1"},
        {"a11": "0"},
        {"a2": None, "a3": None, "a4": "2e5", "a16": "10"},
    ),
    "account": _rows(
        "account",
        {"frequency": "POPLATEK MESICNE", "open_date": "970301"},
        {},
        {"district_id": 2, "open_date": " 920229 "},
        {"open_date": "990105"},
        {"district_id": 6, "open_date": "981231 00:00:00"},
        {"district_id": 3},
        {"district_id": None},
        {"open_date": "000229"},
        {"frequency": "poplatek mesicne"},
    ),
    "client": _rows(
        "client",
        {},
        {"birth_number": "35312"},
        {"birth_number": "731231/0042"},
        {"birth_number": "705001"},
        {"birth_number": " 70101"},
        {"birth_number": None},
        {"birth_number": "700101", "district_id": 99},
    ),
    "disp": _rows(
        "disp",
        {"disp_type": "OWNER"},
        {},
        {"client_id": 2, "disp_type": "Disponent"},
        {"client_id": 2, "account_id": 3},
        {"client_id": 3, "account_id": 2},
        {"disp_type": " owner"},
        {"account_id": 5},
    ),
    "card": _rows(
        "card",
        {"card_type": "classic", "issued": "960101 00:00:00"},
        {},
        {"disp_id": 2, "card_type": "gold"},
        {"disp_id": 4},
        {"card_type": "GOLD"},
        {"issued": "1996-05-14"},
    ),
    "loan": _rows(
        "loan",
        {
            "loan_date": "970915",
            "amount": "1200",
            "duration": "12",
            "payments": "101",
            "status": "A",
        },
        {},
        {
            "loan_date": "970228",
            "status": "D",
            "amount": "200000.9",
            "duration": "24.5",
        },
        {"account_id": 2, "loan_date": "990301", "status": "B"},
        {"duration": "99999999999"},
        {"amount": "0.5"},
        {"status": None},
    ),
    "order": _rows(
        "order",
        {"amount": "10.5", "account_to": "007"},
        {"k_symbol": " UVER "},
        {"k_symbol": "UVER", "account_id": 4, "bank_to": None},
        {"k_symbol": " "},
        {"k_symbol": SPECIAL_CHARS_TEXT},
        {"amount": "0", "k_symbol": None},
    ),
    "trans": [
        make_transaction(1, 10, "970215", "100", "100"),
        make_transaction(
            2, 12, "970410", "150", "-50", trans_type="VYBER", operation="VYBER"
        ),
        make_transaction(3, 11, "970410", " 70.00\t", "2e1", bank="AB", account=" "),
        make_transaction(4, 11, "970410", "71", "21"),
        make_transaction(5, 13, "971399", "5", "25"),
        make_transaction(
            6, 13, "970430", "5", "25.10", operation=None, k_symbol="UROK\xa0"
        ),
        make_transaction(
            7, 14, "970501", "1", "26", operation="SEK", k_symbol=SPECIAL_CHARS_TEXT
        ),
        make_transaction(8, 14, "970501", "1", "26"),
        make_transaction(
            9,
            15,
            "981005",
            "0",
            "900",
            trans_type="VYDAJ",
            operation="VYBER",
            k_symbol="SLUZBY",
        ),
        make_transaction(
            10,
            16,
            "930101",
            "40",
            "-40",
            account_id=2,
            trans_type="VYDAJ",
            k_symbol="?",
        ),
        make_transaction(11, 17, "980101", "-1", "0"),
        make_transaction(12, 18, "980101", "1", "NaN"),
        make_transaction(13, 19, "980101", "1", "1", account_id=5),
        make_transaction(14, 20, "980101", "1", "1", account_id=None),
        make_transaction(15, 21, "980101", "1e15", "1"),
        make_transaction(16, 22, "980701", "3", "3", account_id=3),
        make_transaction(17, 10, "980301", "8", "8", account_id=4),
    ],
    "card_tx": _rows(
        "card_tx",
        {component: f"0.{index}" for index, component in enumerate(PCA_COLUMNS)}
        | {"class_label": "0"},
        {"amount": "5", "v1": "0"},
        {"amount": " 5.0", "v1": "-0.0", "class_label": "0e0"},
        {"amount": "5", "v1": "0", "class_label": "1"},
        {"amount": "0", "time_offset": "-3601.5"},
        {"amount": "30001", "time_offset": "90000.9", "class_label": "1.0"},
        {"v7": "1d"},
        {"v7": "1-2"},
        {"v28": None},
        {"amount": "-1"},
        {"class_label": "0.5"},
    ),
    "credit": _rows(
        "credit",
        {"age": "30", "amount": "1500", "months_loan_duration": "24"},
        {
            "job": "mangement self-employed",
            "checking_balance": "unknown",
            "telephone": "yes",
        },
        {
            "default_code": "2.0",
            "months_loan_duration": "0",
            "housing": SPECIAL_CHARS_TEXT,
            "installment_rate": "?",
        },
        {"housing": None, "age": "100.9"},
        {"age": "17", "job": "mangement self-employed"},
        {"default_code": "1.5"},
    ),
    "contact": _rows(
        "contact",
        {"age": "40", "month_name": "may", "y": "no"},
        {"pdays": "999.0", "job": "unknown", "housing": "unknown", "loan": "yes"},
        {
            "y": "yes",
            "campaign": "0",
            "job": None,
            "contact": SPECIAL_CHARS_TEXT,
            "euribor3m": "-0.2",
        },
        {"campaign": "7", "duration": "400", "euribor3m": "3", "y": "yes"},
        {"pdays": "never"},
        {"month_name": "May"},
        {"y": None},
    ),
}
