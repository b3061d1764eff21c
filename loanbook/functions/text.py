"""Text clean-up."""

from pyspark.sql import Column, functions as F

# ASCII white space removed from both ends of a field: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def strip(c) -> Column:
    """Field with leading and trailing white space removed; NULL stays NULL."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Stripped field, NULL when nothing is left."""
    return F.nullif(strip(c), F.lit(""))
