"""Parse raw cells into typed values. Unparseable cells return null and never raise an error."""

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    lpad,
    nanvl,
    regexp_extract,
    replace,
    rlike,
    try_to_date,
    when,
)

from lotledger.functions.text import WHITE_SPACE, WHITE_SPACE_CHARACTERS, is_ascii

# Spark's casts also accept ``2F``, ``1d`` and ``Infinity``, so validate the numeric format first.
# Commas are treated as thousands separators in any position.
_SIGN = r",*+[+-]?,*+"
_DIGITS = r"[0-9][0-9,]*+"
_DECIMAL = (
    rf"{_SIGN}(?:{_DIGITS}(?:\.[0-9,]*+)?|\.,*+{_DIGITS})(?:[eE]{_SIGN}{_DIGITS})?"
)
_INTEGER = rf"{_SIGN}(?:[0-9],*+){{1,9}}|[+-]?[0-9]{{1,9}}\.0"
# Fast path: numbers that are not placeholders, cannot overflow and need no cleanup before casting.
_PLAIN_NUMBER = r"^[1-9][0-9]{0,17}+(?:\.[0-9]++)?+\z"
_NOT_ZERO = rf"(?!0(?:\.0)?{WHITE_SPACE}*\z)"


def _parse_double(cell: Column | str, pattern: str) -> Column:
    """Parse the cell as a double if it matches ``pattern``, ignoring leading and trailing whitespace."""
    cell = col(cell) if isinstance(cell, str) else cell
    is_match = rlike(cell, lit(rf"^{WHITE_SPACE}*{pattern}{WHITE_SPACE}*\z"))
    # The cast already ignores ASCII whitespace, which is much cheaper than trimming.
    trimmed = when(~is_ascii(cell), btrim(cell, lit(WHITE_SPACE_CHARACTERS))).otherwise(
        cell
    )
    return when(is_match, replace(trimmed, lit(",")).try_cast("double"))


def number(cell: Column | str, keep_zero: bool = False) -> Column:
    """Parse a finite number: ``1,234.5`` gives 1234.5, while ``85%``, ``2F`` and the placeholder ``0`` give null."""
    cell = col(cell) if isinstance(cell, str) else cell
    value = _parse_double(cell, _DECIMAL if keep_zero else _NOT_ZERO + _DECIMAL)
    # Modulo infinity preserves finite values and turns overflows such as 1e400 into NaN, evaluating the value once.
    finite = nanvl(value % math.inf, lit(None))
    return (
        when(cell.isNull(), None)
        .when(cell.rlike(_PLAIN_NUMBER), cell.try_cast("double"))
        .otherwise(finite)
    )


def integer(cell: Column | str) -> Column:
    """Parse an integer of up to nine digits: ``2,013`` and ``2013.0`` give 2013, while ``2.5`` gives null."""
    return _parse_double(cell, f"{_NOT_ZERO}(?:{_INTEGER})").cast("int")


def year(cell: Column | str) -> Column:
    """Parse a year of exactly four digits."""
    return _parse_double(cell, r"[0-9]{4}(?:\.0)?").cast("int")


def date_key(cell: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` date key. Any eight digits are accepted, even if they are not a valid date."""
    return _parse_double(cell, r"[0-9]{8}(?:\.0)?").cast("bigint")


def key_to_date(key: Column | str) -> Column:
    """Convert a date key to a date, or null if the date is invalid."""
    return try_to_date(lpad(key, 8, "0"), "yyyyMMdd")


def iso_date(cell: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any time component."""
    pattern = rf"^{WHITE_SPACE}*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})"
    return when(
        rlike(cell, lit(pattern)), regexp_extract(cell, pattern, 1).try_cast("date")
    )


def to_timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
