"""Exact money and size conversions.

Sizes travel as doubles with float noise (0.30000000000000004); the ledger
works in integer satoshi (10^-8 coin) and whole yen so that sums are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SATOSHI = 100_000_000


def to_satoshi(size: Column | str, clean_first: bool = True) -> Column:
    """Integer satoshi of a coin size, rounding half to even.

    With ``clean_first`` the size is first rounded half-even to 8 decimals,
    which removes float noise before scaling.
    """
    c = F.col(size) if isinstance(size, str) else size
    if clean_first:
        c = F.bround(c, 8)
    return F.bround(c * F.lit(SATOSHI), 0).cast("long")


def from_satoshi(sat: Column | str) -> Column:
    """Coin size of an integer satoshi amount."""
    c = F.col(sat) if isinstance(sat, str) else sat
    return c.cast("double") / F.lit(SATOSHI)


def trunc_long(x: Column | str) -> Column:
    """Truncate toward zero to a long (mid prices, equity)."""
    c = F.col(x) if isinstance(x, str) else x
    return c.cast("long")


def round_long(x: Column | str) -> Column:
    """Round half to even to a long (book level prices)."""
    c = F.col(x) if isinstance(x, str) else x
    return F.bround(c, 0).cast("long")


def order_size(sat: Column | str) -> Column:
    """Order size in coin units rounded half-even to the exchange's 3 decimals."""
    return F.bround(from_satoshi(sat), 3)
