"""Parse spreadsheet cell text into typed values. Unparseable values become null.

Every function takes the name of a string column. None raises on bad input, and none depends on the
session's time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from leadledger.functions.quoting import sql_literal, sql_literal_list, quote_identifier
from leadledger.schema import Kind

# Null markers written by spreadsheets and data tools. Matching is exact and case-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Boolean literals used by Russian and English spreadsheets.
FALSE_TOKENS = ("ЛОЖЬ", "False")
TRUE_TOKENS = ("ИСТИНА", "True")

_MAX_MISSING_TOKEN_LENGTH = max(len(token) for token in MISSING_TOKENS)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_OF_DAY_PATTERN = r" \d\d?:\d\d(?::\d\d)?"
_DAY_FIRST_PATTERN = rf"(\d\d?)([./-])(\d\d?)\2({_YEAR_PATTERN})"
_YEAR_FIRST_PATTERN = rf"({_YEAR_PATTERN})-(\d\d)-(\d\d)"
# The last alternative is a catch-all that keeps unsupported formats from reaching the lenient cast.
_TIMESTAMP_PATTERN = rf"(?s)^(?: *(?:{_DAY_FIRST_PATTERN}|{_YEAR_FIRST_PATTERN})({_TIME_OF_DAY_PATTERN})? *|.*)\z"
_YEAR_FIRST_REPLACEMENT = "$4$5-$3$6-$1$7$8"
_ISO_TIMESTAMP_PATTERN = rf"^ *{_YEAR_FIRST_PATTERN}(?:{_TIME_OF_DAY_PATTERN})? *\z"

_PLAIN_NUMBER_PATTERN = r"^-?\d{1,15}(?:\.\d+)?\z"
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)? *\z"


def text(name: str) -> Column:
    """Return the text unchanged, or null if it is a missing-value token."""
    cell = quote_identifier(name)
    return expr(
        f"if(octet_length({cell}) <= {_MAX_MISSING_TOKEN_LENGTH}"
        f" AND {cell} IN ({sql_literal_list(MISSING_TOKENS)}), NULL, {cell})"
    )


def time(name: str) -> Column:
    """Parse ``d.m.yyyy``, ``d/m/yyyy``, ``d-m-yyyy`` or ``yyyy-mm-dd`` as ``timestamp_ntz``.

    ``h:mm`` or ``h:mm:ss`` may follow. Each cell is parsed independently, so formats can be mixed.
    One regex replacement and one cast are much cheaper than trying each format in turn, where
    every failed attempt throws an exception.
    """
    year_first = f"regexp_replace({quote_identifier(name)}, {sql_literal_list([_TIMESTAMP_PATTERN, _YEAR_FIRST_REPLACEMENT])})"
    return expr(f"try_cast({year_first} AS timestamp_ntz)")


def iso_time(name: str) -> Column:
    """Parse a ``timestamp_ntz``, accepting only the year-first format."""
    cell = quote_identifier(name)
    return expr(
        f"if({cell} RLIKE {sql_literal(_ISO_TIMESTAMP_PATTERN)}, try_cast({cell} AS timestamp_ntz), NULL)"
    )


def number(name: str) -> Column:
    """Parse plain or scientific notation as an exact decimal. The magnitude must be below 10^15."""
    return expr(_parse_decimal_sql(quote_identifier(name)))


def whole_number(name: str) -> Column:
    """Parse a number and truncate it toward zero."""
    return expr(_parse_integer_sql(quote_identifier(name)))


def money(name: str) -> Column:
    """Parse a number and round it to cents, with ties rounded away from zero."""
    cell = quote_identifier(name)
    money_type = Kind.MONEY.sql_type
    return expr(
        f"if({cell} RLIKE {sql_literal(_PLAIN_NUMBER_PATTERN)},"
        f" try_cast({cell} AS {money_type}), try_cast({_parse_decimal_sql(cell)} AS {money_type}))"
    )


def flag(name: str) -> Column:
    """Parse a boolean literal as 0 or 1, falling back to integer parsing."""
    cell = quote_identifier(name)
    return expr(
        f"CASE WHEN {cell} IN ('0', {sql_literal_list(FALSE_TOKENS)}) THEN 0"
        f" WHEN {cell} IN ('1', {sql_literal_list(TRUE_TOKENS)}) THEN 1 ELSE {_parse_integer_sql(cell)} END"
    )


def scrubbed_amount(name: str) -> Column:
    """Parse a number using only its digits, dots and commas, treating commas as decimal points."""
    digits = (
        f"translate(regexp_replace({quote_identifier(name)}, '[^0-9.,]', ''), ',', '.')"
    )
    return expr(
        f"if({_parse_decimal_sql(digits)} IS NULL, NULL, try_cast({digits} AS double))"
    )


CELL_PARSERS = {
    Kind.TEXT: text,
    Kind.TIME: time,
    Kind.WHOLE: whole_number,
    Kind.MONEY: money,
    Kind.FLAG: flag,
}


def _parse_decimal_sql(cell: str) -> str:
    # Check the magnitude as a double first: an extreme exponent would stall decimal arithmetic.
    magnitude = f"abs(try_cast({cell} AS double))"
    return (
        f"CASE WHEN {cell} NOT RLIKE {sql_literal(_NUMBER_PATTERN)} THEN NULL WHEN {magnitude} < 1e-23 THEN 0"
        f" WHEN {magnitude} <= 1e15 THEN try_cast({cell} AS decimal(38,23)) END"
    )


def _parse_integer_sql(cell: str) -> str:
    return (
        f"if({cell} RLIKE {sql_literal(_PLAIN_NUMBER_PATTERN)},"
        f" try_cast(substring_index({cell}, '.', 1) AS bigint),"
        f" try_cast({_parse_decimal_sql(cell)} AS bigint))"
    )
