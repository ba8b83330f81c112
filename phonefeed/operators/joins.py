"""Join helpers: broadcast a side only after checking that it is small.

A lookup is broadcast when one bounded job proves it has at
most ``max_rows`` rows and ``max_bytes`` bytes of data. Otherwise the join is left to
Spark's shuffle join, where adaptive execution splits skewed partitions (one hot key does
not end up in one task). The outcome is remembered per DataFrame object; a new DataFrame
over changed data is checked again.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest side that is broadcast to every executor, in rows and in bytes of column data.
# A session can change either with the settings below.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
BROADCAST_ROW_LIMIT_SETTING = "phonefeed.broadcast.maxRows"
BROADCAST_BYTE_LIMIT_SETTING = "phonefeed.broadcast.maxBytes"

# Size checks already made, per DataFrame object (a lookup reused by many jobs is checked once).
_checked: "weakref.WeakKeyDictionary[DataFrame, bool]" = weakref.WeakKeyDictionary()


def broadcast_row_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROW_LIMIT_SETTING, str(BROADCAST_ROW_LIMIT)))


def broadcast_byte_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTE_LIMIT_SETTING, str(BROADCAST_BYTE_LIMIT)))


def _row_bytes(df: DataFrame) -> Column:
    """Approximate bytes of one row: text and binary by length, other values as 8 bytes."""
    total = F.lit(0).cast("long")
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            total = total + F.coalesce(F.octet_length(c), F.lit(0)).cast("long")
        else:
            total = total + F.lit(8)
    return total


def is_small(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of data.

    For a stored table this reads at most ``max_rows + 1`` rows. An aggregated side would be
    computed in full first, so leave those to adaptive execution.
    """
    rows = broadcast_row_limit(df) if max_rows is None else max_rows
    size = broadcast_byte_limit(df) if max_bytes is None else max_bytes
    probe = df.limit(rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    return probe["n"] <= rows and (probe["b"] or 0) <= size


def broadcast_if_small(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven small, else ``df`` unchanged."""
    explicit = max_rows is not None or max_bytes is not None
    small = None if explicit else _checked.get(df)
    if small is None:
        small = is_small(df, max_rows, max_bytes)
        if not explicit:
            _checked[df] = small
    return F.broadcast(df) if small else df


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition equal on every key, NULL equal to NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond
