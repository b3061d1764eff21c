"""Letter codes to labels and flags."""

from pyspark.sql import Column, functions as F

from loanbook.functions.text import strip


def decode(c, labels: dict) -> Column:
    """Stripped code mapped through ``labels``; an unknown, blank or NULL code gives NULL.

    Matching is exact, so letter case matters.
    """
    code = strip(c)
    expr = None
    for key, label in labels.items():
        expr = F.when(code == key, F.lit(label)) if expr is None else expr.when(code == key, F.lit(label))
    return expr


def flag_in(c, values) -> Column:
    """True when the stripped field is one of ``values``, false for other text, NULL for NULL."""
    raw = F.col(c) if isinstance(c, str) else c
    return F.when(raw.isNotNull(), strip(raw).isin(list(values)))


def yes_flag(c) -> Column:
    """True for ``Y``, false for any other text, NULL for NULL."""
    return flag_in(c, ["Y"])
