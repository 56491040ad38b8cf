"""A set of ids of fixed size that every task can hold.

An id outside the set may look like a member, never the reverse, so the set
serves to keep rows out of a shuffle that a join would drop anyway.  Beyond some
ten million ids it lets more and more rows through and the join does all the work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_PART = 1 << 15


def slot(column: str) -> Column:
    """The bit that stands for an id."""
    return F.pmod(F.xxhash64(column), F.lit(BITS))


def collect_bitmap(ids: DataFrame, column: str) -> np.ndarray:
    """Bytes with the bits of all values of the column set."""
    at = ids.select(slot(column).alias("at"))
    parts = at.groupBy(F.expr(f"at div {_PART}").alias("part")).agg(F.expr(f"bitmap_construct_agg(at % {_PART})").alias("bits")).toPandas()
    bitmap = np.zeros((BITS // _PART, _PART // 8), np.uint8)
    for part, bits in zip(parts["part"], parts["bits"]):
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def marked(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot's bit is set."""
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
