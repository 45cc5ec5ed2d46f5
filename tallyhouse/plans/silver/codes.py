"""Source system codes and their labels."""

# How often an account's statement is issued.
FREQUENCIES = {
    "POPLATEK MESICNE": "monthly",
    "POPLATEK TYDNE": "weekly",
    "POPLATEK PO OBRATU": "after_transaction",
}

# Transaction direction by type. VYBER is a withdrawal that the source records as a separate type.
DIRECTIONS = {"PRIJEM": "credit", "VYDAJ": "debit", "VYBER": "debit"}

# Transaction operations. Interest transactions have no operation code.
OPERATIONS = {
    "VYBER KARTOU": "card_withdrawal",
    "VKLAD": "cash_deposit",
    "PREVOD Z UCTU": "incoming_transfer",
    "VYBER": "cash_withdrawal",
    "PREVOD NA UCET": "outgoing_transfer",
}

# Purpose (k_symbol) of a transaction or standing order.
PURPOSES = {
    "POJISTNE": "insurance",
    "SLUZBY": "statement_fee",
    "UROK": "interest_credited",
    "SANKC. UROK": "overdraft_interest",
    "SIPO": "household_payment",
    "DUCHOD": "pension",
    "UVER": "loan_repayment",
    "LEASING": "leasing",
}

# Loan statuses, and the subsets for defaulted and finished loans.
LOAN_STATUSES = {
    "A": "finished_ok",
    "B": "finished_not_paid",
    "C": "running_ok",
    "D": "running_in_debt",
}
DEFAULT_STATUSES = ("B", "D")
FINISHED_STATUSES = ("A", "B")

# Card types, from lowest to highest tier.
CARD_TYPES = ("junior", "classic", "gold")

# Month names in campaign files.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Transaction labels with no corresponding code in the source.
INTEREST_OPERATION = "interest_credit"
NO_CATEGORY = "none"
