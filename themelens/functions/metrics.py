"""Share arithmetic for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def round_half_up_ratio(numerator: Column, denominator: Column, digits: int = config.SHARE_DIGITS) -> Column:
    """``numerator / denominator`` rounded half-up to ``digits`` decimals, exactly.

    Works on the integers, ``floor((2·10^d·k + n) / (2n)) / 10^d``, so no binary
    floating-point tie is ever resolved the wrong way. NULL when the denominator is 0
    or NULL.
    """
    scale = 10**digits
    k = numerator.cast("long")
    n = denominator.cast("long")
    # pmod-based floor division keeps the arithmetic in longs.
    top = F.lit(2 * scale) * k + n
    bottom = F.lit(2) * n
    quotient = (top - F.pmod(top, bottom)) / bottom
    return F.when(n > 0, quotient.cast("long") / F.lit(float(scale))).otherwise(F.lit(None).cast("double"))


def round_half_up_sql(numerator: str, denominator: str, digits: int = config.SHARE_DIGITS) -> Column:
    """:func:`round_half_up_ratio` over two column names, as one SQL expression."""
    scale = 10**digits
    k, n = f"CAST({numerator} AS BIGINT)", f"CAST({denominator} AS BIGINT)"
    top, bottom = f"({2 * scale} * {k} + {n})", f"(2 * {n})"
    return F.expr(f"CASE WHEN {n} > 0 THEN CAST(({top} - pmod({top}, {bottom})) DIV {bottom} AS DOUBLE) / "
                  f"CAST({scale} AS DOUBLE) END")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded ``numerator / denominator``; NULL on a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rows_at_least(count_col: str, min_hits: int) -> Column:
    """Aggregate: number of rows whose count reaches ``min_hits``."""
    return F.expr(f"count_if(`{count_col}` >= {int(min_hits)})")
