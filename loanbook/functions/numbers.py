"""Safe numeric casts of tape text."""

from pyspark.sql import Column, functions as F

from loanbook.functions.text import strip


def to_decimal(c, precision: int, scale: int) -> Column:
    """Stripped text as decimal(precision, scale); NULL when not a number or too large."""
    return strip(c).try_cast(f"decimal({precision},{scale})")


def to_int(c) -> Column:
    """Stripped text as an integer.

    A fraction is rounded half away from zero; text that is not a number, or a number
    outside the integer range, gives NULL.
    """
    text = strip(c)
    # Whole numbers take the cheap integer cast; only other text goes through a decimal.
    rounded = F.round(text.try_cast("decimal(38,10)"), 0).try_cast("int")
    return F.coalesce(text.try_cast("int"), rounded)


def within(value: Column, low: int, high: int) -> Column:
    """``value`` when it lies in [low, high], else NULL."""
    return F.when(value.between(low, high), value)


def null_if(value: Column, sentinel) -> Column:
    """``value`` with a "not available" sentinel turned into NULL."""
    return F.nullif(value, F.lit(sentinel))
