"""Mixing sources to target weights by Poisson replication."""

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType

from loanbook.llm.storage import shielded, stored


@shielded("source", "row_id")
def mix_sources(docs: DataFrame, source: str = "source", row_id: str = "doc_id", weights: dict[str, float] = None,
                temperature: float = 0.7, scale: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat or drop documents so that each source gets its target share, in random order.

    ``weights`` gives target shares by source name (a source it does not name gets none);
    without it a source of n documents weighs n ** ``temperature``, which lifts small sources.
    The result has about ``scale`` times as many rows as ``docs``. A document's mean number of
    copies is the rate of its source, and its own number is drawn from the Poisson distribution
    of that rate by inverting it at a hash of ``row_id``: the same seed gives the same mixture
    however the rows are partitioned, and rows with equal ids are repeated equally often.

    Adds ``copy`` (1, 2, ...). A null source is a source of its own, weighed as the name "".
    """
    named = F.coalesce(F.col(source).cast("string"), F.lit(""))
    sizes = docs.groupBy(named.alias("_source")).agg(F.count("*").alias("_rows"))
    if weights is None:
        weight = F.pow("_rows", F.lit(temperature))
    else:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(table[F.col("_source")].cast("double"), F.lit(0.0))
    sizes = stored(sizes.withColumn("_weight", weight), "source-sizes")
    total = sizes.agg(F.sum("_rows"), F.sum("_weight")).first()  # one row
    rate = F.lit(scale * (total[0] or 0) / (total[1] or 1)) * F.col("_weight") / F.col("_rows")

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(row_id)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    copies = _poisson(uniform, F.col("_rate"))
    mixed = (docs.drop("copy").withColumn("_source", named)
             .join(sizes.select("_source", rate.alias("_rate")), "_source")
             .withColumn("_copies", copies).where("_copies > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
             .withColumn("_order", F.xxhash64(F.lit(seed + 1), F.col(row_id), F.col("copy"))))
    return (mixed.repartition("_order").sortWithinPartitions("_order")
            .select(*[c for c in docs.columns if c != "copy"], "copy"))


@F.pandas_udf(IntegerType())
def _poisson(uniform: pd.Series, rate: pd.Series) -> pd.Series:
    return pd.Series(poisson_quantiles(uniform.to_numpy(), rate.to_numpy()))


def poisson_quantiles(uniform: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Smallest k with P(X <= k) >= ``uniform`` for a Poisson X of each rate."""
    counts = np.zeros(len(rates), np.int32)
    for rate in np.unique(rates):
        own = rates == rate
        counts[own] = np.searchsorted(_cumulative(float(rate)), uniform[own])
    return counts


@functools.lru_cache(1024)
def _cumulative(rate):
    """P(X <= 0), P(X <= 1), ... far into the tail; by logarithms, so that no rate is too large."""
    if rate <= 0:
        return np.ones(1)
    k = np.arange(int(rate + 12 * math.sqrt(rate) + 40))
    factorials = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.cumsum(np.exp(k * math.log(rate) - rate - factorials))
