"""Bitmap encoding of id sets as 64-bit words.

Ids are assigned sequentially, so each task's rows produce dense words. Grouping by word index and aggregating
with ``bit_or`` leaves up to 64 times fewer rows to shuffle. Sparse ids get no reduction, but results stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def is_integral_column(df: DataFrame, column: str) -> bool:
    """Return whether the column has an integral type."""
    return isinstance(df.schema[column].dataType, IntegralType)


def bitmap_word_index(column: str) -> Column:
    """Return the index of the 64-bit word that contains the id."""
    return F.expr(f"shiftright(bigint({column}), 6)")


def bitmap_bit_mask(column: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    return F.expr(f"shiftleft(1L, int({column} & 63))")
