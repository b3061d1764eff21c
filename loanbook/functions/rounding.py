"""Rounding of reported doubles."""

from pyspark.sql import Column, functions as F


def round_half_away(c, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` places.

    The value is scaled, shifted by one half away from zero and floored, so that the
    result depends only on the binary value and not on how it prints.
    """
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    scale = float(10 ** digits)
    # Adding 0.0 turns a negative zero into zero.
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale + F.lit(0.0)
