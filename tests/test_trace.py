"""Tests for record-level lineage of a delivery, using synthetic files with deliberate errors."""

from collections import defaultdict
from tallyhouse.plans.reports.trace import trace_delivery
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.lines import LINE_SCHEMA, parse_lines
from tallyhouse.sources.registry import RAW_TABLES
from tallyhouse.sources.storage import create_small_df

ACCOUNT_VALUES = "POPLATEK MESICNE;970301"
TRANSACTION_VALUES = "970401;PRIJEM;VKLAD;5;5;;;"
PAYMENT_HEADER = (
    f"row_id,Time,{','.join(f'V{number}' for number in range(1, 29))},Amount,Class"
)

# Maps each file path to (header, {record: expected rejection code or (gold table, key)}).
FILES = {
    "bank/district/d.asc": (
        ";".join(f"A{n}" for n in range(1, 17)),
        {";".join(["1"] * 16): ("dim_district", 1)},
    ),
    "bank/account/Z.asc": (
        "account_id;district_id;frequency;day",
        {f"1;1;{ACCOUNT_VALUES}": "BAD_HEADER", "x": "MALFORMED"},
    ),
    "bank/account/a.asc": (
        'ACCOUNT_ID;district_id; "frequency" ;Date',
        {
            f" 1.9;1;{ACCOUNT_VALUES}": ("dim_account", 1),
            f"?;1;{ACCOUNT_VALUES}": "KEY_BAD",
            f"2;7;{ACCOUNT_VALUES}": "A_BAD",
            f"2;1;{ACCOUNT_VALUES}": "KEY_DUP",
            f'3;1;"{ACCOUNT_VALUES}': "MALFORMED",
            f"3;1;{ACCOUNT_VALUES}": ("dim_account", 3),
        },
    ),
    "bank/account/b.asc": (
        "account_id;district_id;frequency;date;open_date",
        {f"4;1;{ACCOUNT_VALUES};970301": "BAD_HEADER"},
    ),
    "other/account/c.csv": (
        "date,frequency,district_id,account_id",
        {"970301,POPLATEK TYDNE,1,1e0": "KEY_DUP"},
    ),
    "bank/trans/t.asc": (
        "trans_id;account_id;date;type;operation;amount;balance;k_symbol;bank;account",
        {
            f"70;1;{TRANSACTION_VALUES}": ("fact_transaction", 70),
            f"70;3;{TRANSACTION_VALUES}": "T_DUP",
            f"71;2;{TRANSACTION_VALUES}": "T_BAD",
            f";1;{TRANSACTION_VALUES}": "KEY_BAD",
        },
    ),
    "fraud/card_tx/a.csv": ('"broken"header', {"1": "MALFORMED"}),
    "fraud/card_tx/b.csv": (
        PAYMENT_HEADER,
        {"9" + ",1" * 31: ("fact_card_tx", 2), "8" + ",1" * 31: "F_DUP"},
    ),
    "loose.csv": ("a,b", {"1,2": "BAD_HEADER", "1": "MALFORMED"}),
}


def test_trace_assigns_first_matching_outcome_to_each_record(spark, tmp_path):
    file_lines = [
        (path, line)
        for path, (header, records) in FILES.items()
        for line in (header, "", *records)
    ]
    lines_df = create_small_df(
        spark,
        [(row_id, *file_line) for row_id, file_line in enumerate(file_lines)],
        LINE_SCHEMA,
    )
    table_by_path = {
        path: path.split("/")[1] if "/" in path else None for path in FILES
    }
    expected = [
        (
            path,
            row_num,
            table_by_path[path],
            *(
                (outcome, None, None)
                if isinstance(outcome, str)
                else ("accepted", *outcome)
            ),
        )
        for path, (_, records) in FILES.items()
        for row_num, outcome in enumerate(records.values(), start=1)
    ]
    assert sorted(
        trace_delivery(Warehouse(spark, str(tmp_path)), parse_lines(lines_df)).collect()
    ) == sorted(expected)


def get_well_formed_rows(expected):
    """Return the sample delivery's well-formed records as raw rows by table. Assumes valid headers and keys."""
    load_log_by_file = {
        log_entry["source_file"]: log_entry
        for log_entry in expected["load_log"].to_pylist()
    }
    records = expected.query("SELECT * FROM bronze_rows ORDER BY source_file, row_num")
    rows_by_table = defaultdict(list)
    for row_id, record in enumerate(records.to_pylist()):
        log_entry = load_log_by_file[record["source_file"]]
        table = RAW_TABLES[log_entry["tbl"]]
        fields = dict(
            zip(
                log_entry["column_names"].lower().split("|"),
                record["field_values"],
                strict=True,
            )
        )
        raw_values = {
            column: fields[table.header_names.get(column, column)]
            for column in table.required
        }
        ids = {
            column: int(value) if value.isdigit() else None
            for column, value in raw_values.items()
            if table.is_id(column)
        }
        rows_by_table[table.name].append(raw_values | ids | {"row_id": row_id})
    return rows_by_table
