"""Permissive parsers for exported text. Malformed input yields null instead of raising an error.

The field parsers take and return SQL expression strings, so they can be nested and sent to the JVM in one call.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_EIGHT_DIGITS = r"\A[0-9]{8}\z"
_ZERO = r"\A[+-]?[0.]++(?:[eE]|\z)"
# At most 19 significant digits, which covers every 64-bit integer.
_LIMITED_PRECISION = r"\A[+-]?[0.]*+(?:[0-9]\.?){0,19}+[0.]*+(?:[eE]|\z)"

# Possessive quantifiers prevent a stack overflow in the regex engine on long lines.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def blank_to_null(text: str) -> str:
    """Convert empty strings to null."""
    return f"nullif({text}, '')"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    # btrim with a character set is slow, so skip it when the text starts and ends with visible ASCII.
    return f"""CASE
        WHEN {text} >= '!' AND {text} <= '~' AND substr(binary({text}), -1) >= X'21'
            AND substr(binary({text}), -1) <= X'7E' THEN {text}
        ELSE btrim({text}, '{WHITE_SPACE}') END"""


def decimal_number(text: str) -> str:
    """Parse a decimal with optional sign, fraction and exponent as a double. Rejects ``NaN``, ``2d`` and ``0x1f``."""
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL}' THEN try_cast({text} AS DOUBLE) END"


def whole_number(text: str) -> str:
    """Parse an exact 64-bit integer in any decimal notation (``+3``, ``3.0``, ``30e-1``)."""
    as_long = f"try_cast({text} AS LONG)"
    as_decimal = f"try_cast({text} AS DECIMAL(38, 19))"
    # The range check guards the decimal cast against extreme exponents; the precision check prevents rounding.
    return f"""CASE
        WHEN string({as_long}) = {text} THEN {as_long}
        WHEN {text} NOT RLIKE r'{_DECIMAL}' THEN NULL
        WHEN {text} RLIKE r'{_ZERO}' THEN 0
        WHEN abs(try_cast({text} AS DOUBLE)) BETWEEN 1 AND 1e19 AND {text} RLIKE r'{_LIMITED_PRECISION}'
            AND mod({as_decimal}, 1) = 0 THEN try_cast({as_decimal} AS LONG) END"""


def compact_date(text: str) -> str:
    """Parse a valid calendar date in the eight-digit ``YYYYMMDD`` format."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return f"CASE WHEN {text} RLIKE r'{_EIGHT_DIGITS}' THEN try_cast({iso_date} AS DATE) END"


def csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(","))
    parsed_fields = transform(
        regexp_extract_all(terminated_line, lit(rf"\G({_CSV_FIELD}),")), unquote
    )
    is_well_formed = terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD}),)*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, parsed_fields
    )


def fingerprint_columns(col_names: Iterable[str]) -> dict[str, Column]:
    """Return two 64-bit hash columns that identify a wide row when its values aren't needed.

    Spark's hash functions skip nulls, so each value is hashed with its null flag to preserve column positions.
    """
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in col_names)
    return {
        f"fingerprint_{seed}": expr(f"xxhash64({seed}, {hash_inputs})")
        for seed in (1, 2)
    }
