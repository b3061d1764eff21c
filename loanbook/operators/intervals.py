"""Intervals around the default forecast: how far chance alone can take the number of defaults.

Two things are left to chance: which loans the roll rates were learned from, and which loans then
default. The first is redrawn by a bootstrap in which every loan counts N times, N being Poisson with
mean 1. Loans that made the same moves are alike, and their sum over n loans is Poisson with mean n. So
a draw is made once per pattern of moves, not per loan, and its cost hardly grows with the book.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from loanbook.layouts import forecast_states, transient_states
from loanbook.operators.forecast import BACK_TEST

DRAWS = 1000
TAIL = 0.05


def forecast_intervals(pairs: DataFrame, cutoffs: DataFrame, start: DataFrame, forecast: DataFrame,
                       horizon: int = 12, lookback: int = 12, default_months: int = 3) -> DataFrame:
    """Per cut-off with starting loans: the pooled forecast, a 90 % interval for the defaults, and
    ``beyond_chance``, whether actual defaults fell outside it. Equal data gives equal intervals.

    ``pairs`` are month pairs, ``start`` the starting population, ``forecast`` the pooled forecast.
    """
    origins = transient_states(default_months)
    vector = F.array(*[F.coalesce(F.sum(F.when(F.col("credit_state") == s, F.col("loans"))), F.lit(0)) for s in origins])
    loans = start.groupBy("cutoff_month").agg(vector.alias("loans"), F.sum("actual_defaults").alias("actual"))
    draws = _redraw(_move_patterns(pairs, cutoffs, lookback, default_months), default_months)

    def bounds(rows: pd.DataFrame) -> pd.DataFrame:
        moves = np.array([m if m is not None else np.zeros(len(origins) * (len(origins) + 3)) for m in rows["moves"]], float)
        odds = default_probabilities(moves.reshape(len(rows), len(origins), -1), horizon)
        low, high = default_range(np.array(rows["loans"].iloc[0], float), odds)
        return pd.DataFrame({"cutoff_month": rows["cutoff_month"].iloc[:1], "lower": [low], "upper": [high]})

    ranges = (loans.select("cutoff_month", "loans").join(draws, "cutoff_month", "left")
              .groupBy("cutoff_month").applyInPandas(bounds, "cutoff_month date, lower bigint, upper bigint"))
    actual = F.when(F.col("run_type") == BACK_TEST, F.col("actual"))
    return (loans.select("cutoff_month", "actual").join(F.broadcast(cutoffs), "cutoff_month")
            .join(ranges, "cutoff_month").join(forecast, "cutoff_month")
            .select("cutoff_month", "run_type", F.col("forecast_defaults_v1").alias("forecast_defaults"), "lower", "upper",
                    actual.alias("actual_defaults"), ((actual < F.col("lower")) | (actual > F.col("upper"))).alias("beyond_chance")))


def _move_patterns(pairs, cutoffs, lookback, default_months):
    """How many ``loans`` made the same ``moves`` (counts by state left and state reached) before a cut-off."""
    origins, states = transient_states(default_months), forecast_states(default_months)
    months = cutoffs.select("cutoff_month", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(lookback)), lambda k: F.add_months("cutoff_month", -k))).alias("from_month"))
    moves = F.array(*[F.count_if((F.col("from_state") == a) & (F.col("to_state") == b)) for a in origins for b in states])
    return (pairs.where(F.col("from_state").isin(origins) & F.col("to_state").isin(states))
            .join(F.broadcast(months), "from_month")
            .groupBy("loan_id", "cutoff_month").agg(moves.alias("moves"))
            .groupBy("cutoff_month", "moves").agg(F.count("*").alias("loans")))


def _redraw(patterns, default_months):
    """``DRAWS`` bootstrap totals of ``moves`` for every cut-off.

    The seed of a pattern's draws is its own hash, so neither the order nor the place of rows matters.
    """
    size = len(transient_states(default_months)) * len(forecast_states(default_months))

    def redraw(batches):
        totals = {}
        for batch in batches:
            for month, seed, moves, loans in batch.itertuples(index=False):
                times = np.random.default_rng(seed & (1 << 64) - 1).poisson(loans, DRAWS)
                total = totals.setdefault(month, np.zeros((DRAWS, size), np.int64))
                for cell in np.flatnonzero(moves):
                    total[:, cell] += times * moves[cell]
        for month, total in totals.items():
            yield pd.DataFrame({"cutoff_month": month, "draw": np.arange(DRAWS), "moves": list(total)})

    drawn = (patterns.select("cutoff_month", F.xxhash64("cutoff_month", "moves").alias("seed"), "moves", "loans")
             .mapInPandas(redraw, "cutoff_month date, draw int, moves array<bigint>"))
    return (drawn.groupBy("cutoff_month", "draw")
            .agg(F.array(*[F.sum(F.col("moves")[i]) for i in range(size)]).alias("moves")))


def default_probabilities(moves: np.ndarray, horizon: int) -> np.ndarray:
    """Probability of default within ``horizon`` months by draw and starting state, from the counts of
    moves by draw, state left and state reached. A state that no loan left keeps its loans."""
    draws, origins, states = moves.shape
    matrix = np.tile(np.eye(states), (draws, 1, 1))
    totals = moves.sum(axis=2, keepdims=True)
    matrix[:, :origins] = np.where(totals > 0, moves / np.maximum(totals, 1), matrix[:, :origins])
    return np.linalg.matrix_power(matrix, horizon)[:, :origins, origins]  # Defaulted is the first absorbing state


def default_range(loans: np.ndarray, odds: np.ndarray) -> tuple[int, int]:
    """The 5th and 95th percentile of the number of defaults, over all draws of ``odds`` and over what
    the loans of each state then do; each draw's count is taken for normal, which is right within one."""
    mean = odds @ loans
    spread = np.sqrt(np.maximum((odds * (1 - odds)) @ loans, 1e-12)) * math.sqrt(2)

    def up_to(count):
        return np.mean([math.erfc(x) for x in (mean - count - 0.5) / spread]) / 2

    def percentile(share):
        low, high = 0, int(loans.sum())
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if up_to(middle) >= share else (middle + 1, high)
        return low

    return percentile(TAIL), percentile(1 - TAIL)
