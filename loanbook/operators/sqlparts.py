"""DuckDB SQL fragments for the reference queries that test the operators.

The operators are Spark code; the reference SQL beside them restates each table's
definition in plain SQL so that tests can compare the two. These helpers spell the
shared expressions once, mirroring ``loanbook.functions``.
"""

# The six ASCII white-space characters stripped from both ends of a field.
WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def strip(c: str) -> str:
    return f"trim({c}, {WS})"


def blank_to_null(c: str) -> str:
    return f"nullif({strip(c)}, '')"


def yyyymm(c: str) -> str:
    t = strip(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}(0[1-9]|1[0-2])') "
            f"THEN make_date(CAST(substr({t}, 1, 4) AS INTEGER), CAST(substr({t}, 5, 2) AS INTEGER), 1) END)")


def to_int(c: str) -> str:
    return f"TRY_CAST(round(TRY_CAST({strip(c)} AS DECIMAL(38,10)), 0) AS INTEGER)"


def to_decimal(c: str, p: int, s: int) -> str:
    return f"TRY_CAST({strip(c)} AS DECIMAL({p},{s}))"


def within(expr: str, lo: int, hi: int) -> str:
    return f"(CASE WHEN {expr} BETWEEN {lo} AND {hi} THEN {expr} END)"


def decode(c: str, labels: dict) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in labels.items())
    return f"(CASE {strip(c)} {whens} END)"


def flag_in(c: str, values) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"(CASE WHEN {c} IS NOT NULL THEN {strip(c)} IN ({vals}) END)"


def month_index(c: str) -> str:
    return f"(year({c}) * 12 + month({c}) - 1)"


def mob(first: str, month: str) -> str:
    return f"CAST({month_index(month)} - {month_index(first)} + 1 AS BIGINT)"


def add_months(c: str, n: int) -> str:
    return f"CAST({c} + to_months({n}) AS DATE)"


def round_half_away(expr: str, digits: int) -> str:
    scale = float(10 ** digits)
    x = f"CAST({expr} AS DOUBLE)"
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale} + 0.0)"
