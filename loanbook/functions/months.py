"""Monthly dates.

Every date in the warehouse is the first day of a month. Month arithmetic is done on a
month index (year * 12 + month - 1), which is exact and cheap.
"""

from pyspark.sql import Column, functions as F

from loanbook.functions.text import strip


def yyyymm_to_date(c) -> Column:
    """Six-digit ``YYYYMM`` text (after stripping) to the first of that month, else NULL.

    Anything that is not exactly six ASCII digits with a month from 01 to 12 gives NULL,
    so a five- or seven-digit value, ``2019-3``, month 00 or month 13 never becomes a date.
    The text is read as one integer (a digit-only cast, much cheaper than a date pattern).
    """
    t = strip(c)
    v = t.try_cast("int")
    month = v % 100
    # the cast alone would also accept a sign or trim control characters
    six_digits = (F.length(t) == 6) & (F.length(F.translate(t, "0123456789", "")) == 0)
    return F.when(six_digits & month.between(1, 12),
                  F.make_date(F.floor(v / 100).cast("int"), month, F.lit(1)))


def month_index(c) -> Column:
    """Months since year 0 of a date column: year * 12 + month - 1."""
    d = F.col(c) if isinstance(c, str) else c
    return F.year(d) * 12 + F.month(d) - 1


def months_between_whole(start, end) -> Column:
    """Whole calendar months from ``start`` to ``end`` as a bigint; NULL if either is NULL."""
    return (month_index(end) - month_index(start)).cast("bigint")


def month_mob(first_payment, month) -> Column:
    """Months on book of ``month``: the first payment month is month 1."""
    return months_between_whole(first_payment, month) + F.lit(1).cast("bigint")
