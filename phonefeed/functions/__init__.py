"""Column expressions shared by the operators. All are built-in Spark expressions."""

from phonefeed.functions.text import brand_key, trim_spaces, whitespace_key
from phonefeed.functions.prices import (
    PRICE_PATTERN,
    parse_price,
    price_unreadable,
    rating_value,
)

__all__ = [
    "PRICE_PATTERN",
    "brand_key",
    "parse_price",
    "price_unreadable",
    "rating_value",
    "trim_spaces",
    "whitespace_key",
]
