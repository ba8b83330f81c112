"""Text expressions: space trimming and case/white-space insensitive matching keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around a value before it is compared case-insensitively:
# space, tab and no-break space (U+00A0).
KEY_WHITESPACE = " \t\u00a0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs, U+00A0 and case stay.

    NULL stays NULL and an all-space value becomes ''.
    """
    return F.btrim(_col(c), F.lit(" "))


def whitespace_key(c: str | Column) -> Column:
    """Matching key: surrounding space, tab and U+00A0 removed, then lower-cased.

    NULL has no key (stays NULL).
    """
    return F.lower(F.btrim(_col(c), F.lit(KEY_WHITESPACE)))


def brand_key(c: str | Column) -> Column:
    """Brand matching key that ignores case and surrounding white space."""
    return whitespace_key(c)
