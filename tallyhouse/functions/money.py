"""Exact money arithmetic. Every result is rounded once, to cents, with ties away from zero.

Spark reduces the scale of a decimal product or quotient whose precision would exceed 38 digits, which
causes double rounding. These functions arrange their operands so that this cannot affect the result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schema import TOTAL_TYPE, USD

# Below this amount, the integer arithmetic of the conversion fits in 64 bits.
_MAX_ORDINARY_AMOUNT = 46_000_000_000


def to_usd_sql(amount: str, rate: str, result_type: str = USD) -> str:
    """Build SQL converting the ``amount`` column to USD. Yields null if the ``rate`` column is null or zero.

    Despite the column name ``rate_to_usd``, rates are currency units per dollar, so the rate is the divisor.
    The quotient is truncated to half-cents, which does not affect the final rounding. Amounts below
    ``_MAX_ORDINARY_AMOUNT`` in magnitude use integer division, which is much cheaper than decimal division.
    """
    half_cents = f"bigint({amount} * 200000000) div nullif(bigint({rate} * 1000000), 0)"
    wide_amount = f"CAST({amount} AS decimal(29,2))"
    return f"""
        CASE WHEN abs({amount}) < {_MAX_ORDINARY_AMOUNT}
             THEN CAST(({half_cents}) * 0.005 AS {result_type})
             ELSE CAST(try_divide({wide_amount} - try_mod({wide_amount}, {rate} * 0.005), {rate}) AS {result_type})
        END"""


def to_usd(amount: str, rate: str, result_type: str = USD) -> Column:
    """Return :func:`to_usd_sql` as a column. Use ``TOTAL_TYPE`` as the result type for summed amounts."""
    return F.expr(to_usd_sql(amount, rate, result_type))


def multiply_by_rate(amount: Column, rate: Column) -> Column:
    """Multiply an amount by a rate, working in whole cents to preserve the product's full scale."""
    cents = (amount * 100).cast("decimal(25,0)")
    return (F.round(cents * rate) * Decimal("0.01")).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column) -> Column:
    """Replace a null amount with zero and cast to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning zero if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return coalesce_zero(F.sum(amount if where is None else F.when(where, amount)))
