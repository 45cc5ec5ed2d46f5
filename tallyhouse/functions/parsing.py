"""SQL expressions that parse raw strings into typed values. Malformed input returns null instead of raising."""

from __future__ import annotations

from collections.abc import Sequence

from tallyhouse.functions.expressions import literal, translate

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Birth numbers encode gender by adding this offset to the birth month for women.
_FEMALE_MONTH_OFFSET = 50


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(''.join(map(chr, _WHITESPACE_CODE_POINTS)))})"


def parse_bigint(text: str) -> str:
    """Parse an optionally padded integer as a bigint. Trimming is slow, so it runs only if a direct cast fails."""
    return f"coalesce(try_cast({text} AS bigint), try_cast({trim_whitespace(text)} AS bigint))"


def _extract_number(text: str) -> str:
    return rf"regexp_extract({text}, r'\A{_PADDING_PATTERN}({_NUMBER_PATTERN}){_PADDING_PATTERN}\z', 1)"


def parse_double(text: str) -> str:
    """Parse an optionally padded decimal number as a double. Unlike a cast, this rejects 'NaN', '1d' and '0x1p3'."""
    return f"try_cast({_extract_number(text)} AS double)"


def parse_doubles(texts: Sequence[str]) -> str:
    """Parse each string as in `parse_double` and return an array.

    The per-field regex runs only on rows containing a character other than a digit, '-' or '.'.
    """
    fields = ", ".join(texts)
    extracted = f"transform(array({fields}), text -> {_extract_number('text')})"
    return f"try_cast(if(concat_ws('', {fields}) RLIKE '[^-.0-9]', {extracted}, array({fields})) AS array<double>)"


def sanitize_number(number: str) -> str:
    """Return null unless the magnitude is below 1e15, where integers are exact and cents fit in a bigint.

    Adding 0 normalizes -0.0 to 0.0; streaming state would otherwise treat them as different keys.
    """
    return f"if(abs({number}) < 1e15, {number} + 0D, NULL)"


def parse_yymmdd(text: str) -> str:
    """Parse the first six characters of the trimmed string as a yymmdd date in year 19yy."""
    pattern = rf"(?s)\A(?:{_PADDING_PATTERN}([0-9][0-9])([0-9][0-9])([0-9][0-9]))?.*+"
    return f"try_cast(regexp_replace({text}, r'{pattern}', '19$1-$2-$3') AS date)"


def parse_yes_no(text: str) -> str:
    """Map 'yes' to 1, 'no' to 0, and anything else to null."""
    return translate(text, {"yes": 1, "no": 0})


def _extract_birth_digits(text: str) -> str:
    return f"try_cast(regexp_extract(lpad({text}, 6, '0'), '[0-9]{{6}}', 0) AS int)"


def _is_female(text: str) -> str:
    return f"{_extract_birth_digits(text)} DIV 100 % 100 > {_FEMALE_MONTH_OFFSET}"


def parse_gender(text: str) -> str:
    """Derive gender ('F' or 'M') from the month digits of a birth number."""
    return f"if({_is_female(text)}, 'F', 'M')"


def parse_birth_date(text: str) -> str:
    """Parse the date from a birth number, restoring any missing leading zeros."""
    digits = f"{_extract_birth_digits(text)} - if({_is_female(text)}, {100 * _FEMALE_MONTH_OFFSET}, 0)"
    return parse_yymmdd(f"lpad(CAST({digits} AS string), 6, '0')")


def split_delimited_line(line: str, separator: str) -> str:
    """Split a line into an array of fields, removing only the quoting. Return null if a quoted field is malformed.

    A field that starts with a double quote may contain separators and escaped quotes (""). Other fields are read
    verbatim. Unlike `from_csv`, this needs no fixed column count and distinguishes '' from a missing field.
    """
    field_pattern = f'(?:"(?:[^"]++|"")*+"|(?!")[^{separator}]*+)'
    fields = f"regexp_extract_all(concat('{separator}', {line}), '{separator}({field_pattern})', 1)"
    unquoted = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    simple_pattern = f'(?:"[^"{separator}]*+"|[^"{separator}]*+)'
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, '{separator}')
        WHEN {line} RLIKE r'\A{simple_pattern}(?:{separator}{simple_pattern})*+\z' THEN split(replace({line}, '"'), '{separator}')
        WHEN {line} RLIKE r'\A{field_pattern}(?:{separator}{field_pattern})*+\z' THEN transform({fields}, f -> {unquoted})
    END"""


def normalize_column_name(header_field: str) -> str:
    """Convert a header field to a column name: trim it, strip enclosing quotes, and replace '.' with '_'."""
    return f"""replace(btrim({trim_whitespace(header_field)}, '"'), '.', '_')"""
