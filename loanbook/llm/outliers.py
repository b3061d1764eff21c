"""Rejecting documents whose text statistics are outliers among their language and source.

The centre and spread of the statistics come from a minimum-covariance-determinant estimate:
starting from medians, the mean and covariance of the closest part of a group are computed
again and again, so junk in the group does not shift them.
"""

import math

from pyspark.sql import DataFrame, functions as F

from loanbook.llm.storage import content_key, stored, without
from loanbook.llm.text_statistics import text_counts

#: Spread that is normal for any corpus, added to the estimate: log of the mean word length, and
#: symbols per character, repeated lines per word and repeated words per word.
TOLERANCE = {"_length": 0.04, "_symbols": 0.015, "_lines": 0.015, "_repeats": 0.1}
CORE = 0.75
STEPS = 3
MIN_WORDS = 20
_NAMES = list(TOLERANCE)


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    source: str = "source", tail: float = 1e-4, min_rows: int = 200) -> DataFrame:
    """Counts of every document (see :func:`text_counts`), ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or over 30 % of them in repeated windows.
    The others are kept unless their Mahalanobis distance is one that a share of ``tail`` of
    ordinary documents exceeds. Sources with fewer than ``min_rows`` documents are judged together
    with the other small ones of their language. Null languages and sources form groups of their
    own; a null or empty text fails; repeated rows are judged alike, each in its own row.
    """
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(lang), F.lit("")).alias("_lang"),
                          F.coalesce(F.col(source), F.lit("")).alias("_source"), text_counts(F.col(text)).alias("c"))
    counted = stored(counted.select("doc_id", "_lang", "_source", "c.*").withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 30 * n_words")), "text-counts")

    vectors = {"_length": F.ln(F.expr("word_chars / greatest(n_words, 1)") + 1),
               "_symbols": F.expr("n_symbols / greatest(word_chars, 1)"),
               "_lines": F.expr("n_dup_lines / greatest(n_words, 1)"),
               "_repeats": F.expr("n_repeat_words / greatest(n_words, 1)")}
    large = stored(counted.where("not base_failed").groupBy("_lang", "_source").agg(F.count("*").alias("_rows"))
                   .where(F.col("_rows") >= min_rows), "large-sources")
    group = F.when(F.col("_rows").isNotNull(), F.concat_ws("\0", "_lang", "_source")).otherwise(F.col("_lang"))
    rows = stored(counted.join(large, ["_lang", "_source"], "left").withColumns(vectors)
                  .withColumn("_group", group).drop("_lang", "_source", "_rows"), "text-vectors")
    distance = rows.join(_estimate(rows.where("not base_failed")), "_group", "left").withColumn("_distance", _distance())
    near = F.coalesce(F.col("_distance") <= _chi_square_quantile(1 - tail), F.lit(True))
    return distance.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", (~F.col("base_failed") & near).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", **options) -> DataFrame:
    """``docs`` without the rows that :func:`judge_documents` rejects, whatever their ids: rows with equal text,
    language and source are judged alike."""
    key = content_key(text, lang, source)
    rows = docs.select(key.alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    return without(docs, key, judge_documents(rows, "key", **options).where("not kept").select("doc_id"))


def _estimate(rows):
    """Centre and lower-triangular root of the covariance for every group."""
    middle = rows.groupBy("_group").agg(*[F.percentile_approx(x, [0.1, 0.5, 0.9]).alias(x) for x in _NAMES])
    fits = {f"m{i}": F.col(x)[1] for i, x in enumerate(_NAMES)}
    for i, x in enumerate(_NAMES):
        for j in range(i + 1):
            spread = F.pow((F.col(x)[2] - F.col(x)[0]) / 2.56, F.lit(2)) + TOLERANCE[x] ** 2
            fits[f"r{i}{j}"] = F.sqrt(spread) if i == j else F.lit(0.0)
    fit = stored(middle.select("_group", *[c.alias(n) for n, c in fits.items()]), "start-estimate")
    for _ in range(STEPS):
        measured = rows.join(fit, "_group").select("_group", *_NAMES, _distance().alias("_distance"))
        core = stored(measured.groupBy("_group").agg(F.percentile_approx("_distance", CORE, 1000).alias("_cut")), "cuts")
        moments = (measured.join(core, "_group").where("_distance <= _cut").groupBy("_group").agg(
            *[F.avg(x).alias(f"m{i}") for i, x in enumerate(_NAMES)],
            *[F.covar_pop(x, y).alias(f"c{i}{j}") for i, x in enumerate(_NAMES) for j, y in enumerate(_NAMES[:i + 1])]))
        fit = stored(_with_root(moments), "estimate")
    return fit


def _with_root(moments):
    """Cholesky root of the scaled covariance, column by column."""
    widen = CORE / _chi_square(_chi_square_quantile(CORE), len(_NAMES) + 2)  # the core is narrower than the whole
    for i, x in enumerate(_NAMES):
        for j in range(i + 1):
            cell = F.col(f"c{i}{j}") * widen + (TOLERANCE[x] ** 2 if i == j else 0.0)
            for k in range(j):
                cell = cell - F.col(f"r{i}{k}") * F.col(f"r{j}{k}")
            moments = moments.withColumn(f"r{i}{j}", F.sqrt(cell) if i == j else cell / F.col(f"r{j}{j}"))
    return moments.drop(*[c for c in moments.columns if c.startswith("c")])


def _distance():
    """Squared Mahalanobis distance of a row to its group's estimate."""
    solved = []
    for i, x in enumerate(_NAMES):
        rest = F.col(x) - F.col(f"m{i}")
        for j, part in enumerate(solved):
            rest = rest - F.col(f"r{i}{j}") * part
        solved.append(rest / F.col(f"r{i}{i}"))
    return sum((part * part for part in solved[1:]), solved[0] * solved[0])


def _chi_square(x, degrees=len(_NAMES)):
    """P(X <= x) of the chi-square distribution with an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def _chi_square_quantile(share):
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle) < share else (low, middle)
    return high
