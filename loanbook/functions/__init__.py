"""Column expressions shared by the operators.

Each helper takes and returns a ``Column`` built only from Spark's own functions, so
every expression stays inside whole-stage code generation.
"""

from loanbook.functions.text import strip, blank_to_null
from loanbook.functions.months import yyyymm_to_date, month_index, months_between_whole, month_mob
from loanbook.functions.numbers import to_int, to_decimal, within, null_if
from loanbook.functions.codes import decode, yes_flag, flag_in
from loanbook.functions.rounding import round_half_away

__all__ = [
    "strip", "blank_to_null", "yyyymm_to_date", "month_index", "months_between_whole",
    "month_mob", "to_int", "to_decimal", "within", "null_if", "decode", "yes_flag", "flag_in",
    "round_half_away",
]
