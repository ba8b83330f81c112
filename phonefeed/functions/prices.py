"""Lenient number parsing for the text columns of the landed listings.

Prices arrive as free text. The rule, that of a lenient (non-ANSI) integer cast, is: after
stripping leading and trailing control characters and spaces (U+0000 to U+0020, and
U+007F), the text must be an optional sign, digits, and an optional point followed by
digits, with at least one digit. Its integer part, truncated toward zero,
is the price when it fits a 32-bit integer. Anything else becomes NULL; the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Whole-value pattern of a readable price (Java regex; \z is the true end of input).
PRICE_PATTERN = r"^[\x00-\x20\x7f]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)[\x00-\x20\x7f]*\z"
# Sign and integer digits of a readable price.
_PRICE_HEAD = r"^[\x00-\x20\x7f]*([+-]?)([0-9]*)"

# Readable rating: digits with an optional fraction, value 0 to 5, surrounding white space ignored.
RATING_PATTERN = r"^[0-9]+(?:\.[0-9]+)?\z"
_SURROUNDING_WHITESPACE = r"^[ \t\n\x0B\f\r\u00a0]+|[ \t\n\x0B\f\r\u00a0]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: str | Column) -> Column:
    """Integer price from text under the lenient rule above; NULL when unreadable."""
    c = _col(c)
    sign = F.regexp_extract(c, _PRICE_HEAD, 1)
    digits = F.regexp_extract(c, _PRICE_HEAD, 2)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(c.rlike(PRICE_PATTERN), whole.try_cast("int"))


def parse_price_typed(c: str | Column, data_type) -> Column:
    """Integer price from a column of any type.

    Text goes through :func:`parse_price`. Numbers are truncated toward zero, and values
    outside the 32-bit range (or NaN) become NULL instead of wrapping around.
    """
    if isinstance(data_type, NumericType):
        return _col(c).try_cast("int")
    return parse_price(_col(c).cast("string"))


def price_unreadable(c: str | Column) -> Column:
    """True for a non-NULL price text that does not parse (including 32-bit overflow)."""
    c = _col(c)
    return c.isNotNull() & parse_price(c).isNull()


def rating_value(c: str | Column) -> Column:
    """Rating as a double when readable (digits, optional fraction, 0..5), else NULL."""
    stripped = F.regexp_replace(_col(c), _SURROUNDING_WHITESPACE, "")
    value = stripped.try_cast("double")
    return F.when(stripped.rlike(RATING_PATTERN) & (value >= 0) & (value <= 5), value)
