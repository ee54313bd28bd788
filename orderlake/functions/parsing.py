"""Text-to-value parsing and calendar fields for order columns.

Landing data is text sent by many systems, so every conversion is lenient:
a value that does not read gives NULL instead of failing the query, with ANSI
mode on or off.  Each function returns a Spark Column built only from
built-in expressions, and each value is checked by at most one regular
expression: parsing runs on every row of the largest table, so it is kept
to a shape test followed by cheap string slicing and a ``try_`` cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed from both ends: space, tab, newline, CR, FF, VT.
_OUTER_SPACE_CHARS = " \t\n\r\f\u000b"

# Shapes below end in \z (end of text), not $, which in Java also matches
# before a final line terminator.

# Optional sign, digits, optional fraction.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"

# A plain decimal or scientific number.
_FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Special floating-point words Spark reads, compared in lower case.
_FLOAT_WORDS = ("nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")

# A date as yyyy-M-d (month and day of one or two digits), optionally
# followed by a space or 'T' and a time of day.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove ASCII white space at both ends, newlines included."""
    return F.trim(_col(c), F.lit(_OUTER_SPACE_CHARS))


def parse_quantity(c: Column | str) -> Column:
    """Read a unit count from text as a 32-bit integer, truncated toward zero.

    Accepts an optional sign, digits and an optional fraction, with outer
    white space ignored: ``' 3 '`` gives 3, ``'2.7'`` gives 2, ``'0.5'`` gives
    0.  Exponents, other text and values outside the 32-bit range give NULL.
    """
    text = strip_outer_space(c)
    return F.when(text.rlike(_DECIMAL_TEXT), F.substring_index(text, ".", 1).try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Read a number from text as a double.

    Outer white space is ignored, exponents are allowed and ``NaN`` gives NaN.
    Currency signs, thousands separators, empty text and anything else give
    NULL.
    """
    text = strip_outer_space(c)
    readable = text.rlike(_FLOAT_TEXT) | F.lower(text).isin(*_FLOAT_WORDS)
    return F.when(readable, text.try_cast("double"))


def to_int(c: Column | str, data_type: str) -> Column:
    """Conform a column of any stored type to a 32-bit integer quantity."""
    if data_type == "int":
        return _col(c)
    if data_type == "string":
        return parse_quantity(c)
    return _col(c).try_cast("int")


def to_double(c: Column | str, data_type: str) -> Column:
    """Conform a column of any stored type to a double price."""
    if data_type == "double":
        return _col(c)
    if data_type == "string":
        return parse_double(c)
    return _col(c).try_cast("double")


def normalize_text(c: Column | str) -> Column:
    """Remove U+0020 spaces at both ends, then upper-case by Unicode rules.

    Tabs, no-break spaces and full-width characters are kept, so only true
    spelling variants of one value merge.
    """
    return F.upper(F.trim(_col(c)))


def order_date_value(c: Column | str) -> Column:
    """Read an order date from text, or NULL when it is not a calendar day.

    After trimming outer white space the text must be a 4-digit year and a
    1- or 2-digit month and day separated by '-', optionally followed by a
    space or 'T' and a time of day.  Impossible days such as 2025-02-30 give
    NULL, as do yyyyMMdd and dd/MM/yyyy forms.
    """
    text = strip_outer_space(c)
    day_part = F.substring_index(F.substring_index(text, "T", 1), " ", 1)
    return F.when(text.rlike(_DATE_TEXT), F.call_function("try_to_date", day_part, F.lit("yyyy-M-d")))


def _as_date(c: Column | str, data_type: str) -> Column:
    if data_type == "date":
        return _col(c)
    if data_type.startswith("timestamp"):
        return F.to_date(_col(c))
    return order_date_value(c)


def order_month(c: Column | str, data_type: str = "string") -> Column:
    """The order date's month as 'yyyy-MM', NULL when the date does not read."""
    return F.date_format(_as_date(c, data_type), "yyyy-MM")


def order_year(c: Column | str, data_type: str = "string") -> Column:
    """The order date's calendar year, NULL exactly when order_month is."""
    return F.year(_as_date(c, data_type))


def revenue(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price as an unrounded double; NaN stays NaN."""
    return (_col(quantity) * _col(unit_price)).cast("double")


def null_indicator(c: Column | str) -> Column:
    """1 where the value is NULL, else 0."""
    return _col(c).isNull().cast("int")
