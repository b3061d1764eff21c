"""What drives defaults: the effects of loan age, calendar year and vintage, each net of the others."""

import numpy as np
from pyspark.sql import DataFrame, functions as F

from loanbook.layouts import transient_states

#: The level of a pair in each dimension, in SQL: year of the loan's life, calendar year and vintage.
DIMENSIONS = {
    "age": "cast(greatest(ceil(months_on_book / 12), 1) as int)",
    "period": "year(from_month)",
    "vintage": "vintage_year",
}


def default_drivers(pairs: DataFrame, default_months: int = 3) -> DataFrame:
    """Per dimension and level: loan-months, defaults, their rate, and ``relative_risk``, the factor by
    which the level changes the monthly default rate when the other two dimensions stay the same.

    ``pairs`` are month pairs with ``months_on_book``. Spark counts them by age, period and vintage; the
    model is fitted to these counts, a few thousand rows at most, since all three are calendar years.
    """
    counts = (pairs.where(F.col("from_state").isin(transient_states(default_months)) & (F.col("to_state") != "Unknown")
                          & F.col("months_on_book").isNotNull() & F.col("vintage_year").isNotNull())
              .groupBy(*[F.expr(level).alias(name) for name, level in DIMENSIONS.items()])
              .agg(F.count("*").alias("loan_months"), F.count_if(F.col("to_state") == "Defaulted").alias("defaults"))
              .orderBy(*DIMENSIONS).toArrow())
    exposure, defaults = (counts.column(c).to_numpy() for c in ("loan_months", "defaults"))
    levels, places = zip(*[np.unique(counts.column(name).to_numpy(), return_inverse=True) for name in DIMENSIONS])
    effects = fit_effects(exposure, defaults, places)
    rows = []
    for name, own_levels, place, effect in zip(DIMENSIONS, levels, places, effects):
        for i, level in enumerate(own_levels):
            months, bad = int(exposure[place == i].sum()), int(defaults[place == i].sum())
            rows.append((name, int(level), months, bad, bad / months, float(np.exp(effect[i]))))
    return pairs.sparkSession.createDataFrame(
        rows, "dimension string, level int, loan_months bigint, defaults bigint, default_rate double, relative_risk double")


def fit_effects(exposure: np.ndarray, events: np.ndarray, places, steps: int = 100) -> list[np.ndarray]:
    """Effects on the log of the event rate, one array per dimension; ``places`` gives each row's level.

    Maximises the Poisson log-likelihood minus half the sum of squared effects by Newton's method. The
    penalty settles what data can't: age, period and vintage determine each other. So the effects of a
    dimension sum to zero. Without events all effects are zero.
    """
    sizes = [int(place.max()) + 1 if len(place) else 0 for place in places]
    cuts = np.cumsum(sizes)[:-1]
    if not events.sum():
        return np.split(np.zeros(sum(sizes)), cuts)
    design = np.hstack([np.ones((len(events), 1)), *[np.eye(size)[place] for size, place in zip(sizes, places)]])
    penalty = np.append(0.0, np.ones(sum(sizes)))
    weights = np.append(np.log(events.sum() / exposure.sum()), np.zeros(sum(sizes)))

    def objective(w):
        rate = design @ w
        return events @ rate - exposure @ np.exp(rate) - penalty @ w ** 2 / 2

    for _ in range(steps):
        expected = exposure * np.exp(design @ weights)
        gradient = design.T @ (events - expected) - penalty * weights
        move = np.linalg.solve((design.T * expected) @ design + np.diag(penalty), gradient)
        before = objective(weights)
        while objective(weights + move) < before - 1e-9 * abs(before):  # a step too far
            move = move / 2
        weights = weights + move
        if np.abs(move).max() < 1e-12:
            break
    return np.split(weights[1:], cuts)
