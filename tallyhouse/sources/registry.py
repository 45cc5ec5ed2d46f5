"""Registry of the four data sources and the schemas of their eleven raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SEPARATOR = ","


@dataclass(frozen=True)
class Source:
    """A data provider and the provenance metadata reported in the manifest."""

    name: str
    title: str
    origin: str
    licence: str
    separator: str = DEFAULT_SEPARATOR


BANK = Source(
    "bank",
    title="Accounts, clients, loans and movements of a retail bank",
    origin="PKDD'99 Discovery Challenge, financial data set",
    licence="Anonymised public research data",
    separator=";",
)
FRAUD = Source(
    "fraud",
    title="Two days of card payments, labelled for fraud",
    origin="Worldline and ULB Machine Learning Group, credit card fraud data set",
    licence="ODbL 1.0",
)
CREDIT = Source(
    "credit",
    title="Credit applications and their outcome",
    origin="UCI Machine Learning Repository, Statlog German credit data set",
    licence="CC BY 4.0",
)
MARKETING = Source(
    "marketing",
    title="Sales calls for a term deposit",
    origin="UCI Machine Learning Repository, bank marketing data set",
    licence="CC BY 4.0",
)
SOURCES = (BANK, FRAUD, CREDIT, MARKETING)

# Arrival sequence number for tables without a unique id.
ARRIVAL_ORDER_COLUMN = "row_id"

# The anonymised PCA features of a card payment.
PCA_COLUMNS = tuple(f"v{number}" for number in range(1, 29))


@dataclass(frozen=True)
class RawTable:
    """Definition of a source table before cleaning: ids are bigint and all other columns are strings.

    The first column is the primary key (unique and non-null). `file_name` is the provider's file name,
    and `header_names` maps column names to the provider's header names where they differ.
    """

    name: str
    source: Source
    file_name: str
    layout: str
    header_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.layout.split()

    @property
    def folder(self) -> str:
        """The table's directory, relative to the delivery root."""
        return f"{self.source.name}/{self.name}/"

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.columns[0]

    def is_id(self, column: str) -> bool:
        """Return whether the column is a bigint id rather than a string."""
        return column == self.key or column.endswith("_id")

    def names_of(self, column: str) -> list[str]:
        """Return the accepted lowercase header names for a column."""
        return list(dict.fromkeys([column, self.header_names.get(column, column)]))

    @property
    def required(self) -> list[str]:
        """The columns that must appear exactly once in a header. Excludes arrival order, which can be generated."""
        return [column for column in self.columns if column != ARRIVAL_ORDER_COLUMN]

    def unmatched_columns(self, header: Sequence[str]) -> list[str]:
        """Return the required columns that are missing or duplicated in a lowercase header."""
        return [
            column
            for column in self.required
            if sum(map(header.count, self.names_of(column))) != 1
        ]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            f"{column} {'bigint' if self.is_id(column) else 'string'}"
            for column in self.columns
        )


RAW_TABLES = {
    table.name: table
    for table in (
        RawTable(
            "district",
            BANK,
            "district.asc",
            " ".join(f"a{number}" for number in range(1, 17)),
        ),
        RawTable(
            "account",
            BANK,
            "account.asc",
            "account_id district_id frequency open_date",
            {"open_date": "date"},
        ),
        RawTable("client", BANK, "client.asc", "client_id birth_number district_id"),
        RawTable(
            "disp",
            BANK,
            "disp.asc",
            "disp_id client_id account_id disp_type",
            {"disp_type": "type"},
        ),
        RawTable(
            "card",
            BANK,
            "card.asc",
            "card_id disp_id card_type issued",
            {"card_type": "type"},
        ),
        RawTable(
            "loan",
            BANK,
            "loan.asc",
            "loan_id account_id loan_date amount duration payments status",
            {"loan_date": "date"},
        ),
        RawTable(
            "order",
            BANK,
            "order.asc",
            "order_id account_id bank_to account_to amount k_symbol",
        ),
        RawTable(
            "trans",
            BANK,
            "trans.asc",
            "row_id trans_id account_id trans_date trans_type operation amount balance k_symbol bank account",
            {"trans_date": "date", "trans_type": "type"},
        ),
        RawTable(
            "card_tx",
            FRAUD,
            "creditcard.csv",
            f"row_id time_offset {' '.join(PCA_COLUMNS)} amount class_label",
            {"time_offset": "time", "class_label": "class"},
        ),
        RawTable(
            "credit",
            CREDIT,
            "credit.csv",
            """row_id checking_balance months_loan_duration credit_history purpose amount savings_balance
            employment_length installment_rate personal_status other_debtors residence_history property age
            installment_plan housing existing_credits default_code dependents telephone foreign_worker job""",
            {"default_code": "default"},
        ),
        RawTable(
            "contact",
            MARKETING,
            "bank_additional_data.csv",
            """row_id age job marital education in_default housing loan contact month_name day_of_week duration
            campaign pdays previous poutcome emp_var_rate cons_price_idx cons_conf_idx euribor3m nr_employed y""",
            {"in_default": "default", "month_name": "month"},
        ),
    )
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `raw_<name>.parquet` from `data_dir` using its registered schema."""
    return spark.read.schema(RAW_TABLES[name].schema).parquet(
        f"{data_dir}/raw_{name}.parquet"
    )
