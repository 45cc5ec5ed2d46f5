"""A compact, lossless encoding of accepted transactions that reduces row size for the ledger shuffle and sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import flag, literal
from tallyhouse.plans.silver import codes

# Silver columns that can be recomputed from columns the ledger already requires.
DERIVED_COLUMNS = {
    "amount": "abs(signed_amount)",
    "is_zero_amount": flag("signed_amount = 0"),
    "is_negative_balance": flag("balance_after < 0"),
}

# All possible values of each label column after cleaning.
_LABELS = {
    "direction": codes.DIRECTIONS.values(),
    "operation": [*codes.OPERATIONS.values(), codes.INTEREST_OPERATION],
    "category": [*codes.PURPOSES.values(), codes.NO_CATEGORY],
}


def encode_transactions(accepted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode `columns` of newly cleaned transactions.

    Drops `DERIVED_COLUMNS` and packs the label columns into a single integer, one byte each.
    """
    label_exprs = [
        f"shiftleft(array_position({labels}, {name}), {shift})"
        for name, labels, shift in _get_label_encodings(columns)
    ]
    passthrough_columns = [
        name for name in columns if name not in DERIVED_COLUMNS and name not in _LABELS
    ]
    return accepted_df.selectExpr(
        *passthrough_columns,
        *([f"{' | '.join(label_exprs)} AS _labels"] if label_exprs else []),
    )


def decode_transactions(encoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the `columns` encoded by `encode_transactions`, followed by any columns added after encoding."""
    decode_exprs = DERIVED_COLUMNS | {
        name: f"element_at({labels}, int(shiftright(_labels, {shift}) & 255))"
        for name, labels, shift in _get_label_encodings(columns)
    }
    added_columns = [
        name for name in encoded_df.columns if name not in (*columns, "_labels")
    ]
    return encoded_df.selectExpr(
        *(
            f"{decode_exprs[name]} AS {name}" if name in decode_exprs else name
            for name in columns
        ),
        *added_columns,
    )


def _get_label_encodings(columns: Sequence[str]) -> list[tuple[str, str, int]]:
    """Return (column name, SQL array of labels, bit offset) for each label column in `columns`."""
    label_columns = [name for name in _LABELS if name in columns]
    return [
        (name, f"array({', '.join(map(literal, _LABELS[name]))})", 8 * i)
        for i, name in enumerate(label_columns)
    ]
