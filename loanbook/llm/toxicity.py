"""Toxicity of documents by two Kneser-Ney models, one of toxic and one of ordinary text.

Each model gives the probability of the next byte in a word after the ``ORDER`` before it. Both
back off to the same shorter-context counts, taken over all documents, labelled or not, so an
expression too rare to judge is as likely in one class as in the other. A text's evidence is
the highest mean log-likelihood ratio per word in any stretch of ``STRETCH`` words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from loanbook.llm.storage import stored
from loanbook.llm.text_arrays import hash_words, ragged, slices

ORDER = 5
STRETCH = 16
DISCOUNT = 0.75


def score_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    label: str = "toxic", max_per_class: int = 20_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) per document.

    Documents whose crc32(id) mod 5 is 0 are held out: no label of theirs is used. Of the other
    labelled ones, at most ``max_per_class`` of each class, taken by hash, teach the models
    (remainders 2 to 4) or the threshold (remainder 1), which also bounds the models sent to the
    tasks; the shared counts come from all of ``docs``. A byte sequence that neither class has is no
    evidence: the classes differ in size, and the smaller one would claim it. All texts are scored whole;
    null and empty ones get the score of no evidence. Null labels teach nothing. Without labelled
    rows of both classes every score is the share of toxic labels, or 0.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("toxic"),
                          F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)).alias("fold"))
    known = known.where("fold != 0 and toxic in (0, 1)")
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("_id"), "_id").limit(max_per_class) for c in (0, 1)]
    sample = stored(picked[0].unionByName(picked[1]), "labelled-sample")
    taught = stored(docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(sample), docs[doc_id] == F.col("_id"))
                    .select("text", "toxic", "fold"), "labelled-texts")

    model = stored(_log_ratios(taught.where("fold > 1"), docs.select(F.col(text).alias("text"))), "toxicity-model").toArrow()
    grams, ratios = (model.column(c).to_numpy() for c in ("gram", "ratio"))
    order = np.argsort(grams)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((grams[order], ratios[order].astype(np.float32)))
    pairs = taught.where("fold = 1").select("text", "toxic").mapInArrow(_evidence(shared), "toxic int, evidence double")
    slope, offset = fit_logistic(*(pairs.toArrow().column(c).to_numpy() for c in ("evidence", "toxic")))

    rows = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, evidence double"
    score = 1 / (1 + F.exp(-(slope * F.col("evidence") + offset)))
    return (rows.mapInArrow(_evidence(shared), schema).withColumn("score", score)
            .select("doc_id", (F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0)
                    .alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def byte_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each byte of the given words, and the end of each word: that byte and the ``ORDER``
    before it in the word as one integer, the byte itself lowest."""
    lengths = ends - starts
    firsts = np.cumsum(lengths + 1) - lengths - 1
    spread = np.zeros(int((lengths + 1).sum()) + ORDER, np.uint64)
    inside = ragged(firsts, lengths)
    spread[inside + ORDER] = data[ragged(starts, lengths)]
    grams, open_ = spread[ORDER:].copy(), np.ones(len(spread) - ORDER, bool)
    for back in range(1, ORDER + 1):
        before = spread[ORDER - back:len(spread) - back]
        open_ &= before != 0  # a zero ends the word before
        grams |= np.where(open_, before, np.uint64(0)) << np.uint64(8 * back)
    return grams


def _words(texts):
    return hash_words(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))


def _log_ratios(taught, texts):
    """``gram`` and ``ratio``: log of toxic over ordinary probability of a byte after its context."""
    def count(batches):
        for batch in slices(batches):
            words = _words(batch.column(0))
            toxic = np.repeat(batch.column(1).to_numpy(), np.diff(words.offsets))
            for label in (0, 1):
                own = toxic == label
                grams, times = np.unique(byte_grams(words.data, words.starts[own], words.ends[own]), return_counts=True)
                counts = [times, np.zeros_like(times)]
                yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(counts[1 - label]),
                                                  pa.array(counts[label])], ["gram", "toxic", "ordinary"])

    counts = stored(taught.select("text", "toxic").mapInArrow(count, "gram long, toxic long, ordinary long")
                    .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
                    .withColumns({"context": F.shiftright("gram", 8), "short": F.expr("gram & 16777215")}), "byte-grams")
    def list_kinds(batches):
        for batch in slices(batches):
            words = _words(batch.column(0))
            _, once = np.unique(words.hashes, return_index=True)
            grams = np.unique(byte_grams(words.data, words.starts[once], words.ends[once]))
            yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64))], ["gram"])

    # shared backoff: in how many contexts a byte follows the last two bytes, and any bytes
    known = stored(texts.mapInArrow(list_kinds, "gram long").distinct().groupBy(F.expr("gram & 16777215").alias("short"))
                   .agg(F.count("*").alias("kinds")), "byte-contexts")
    byte = F.expr("short & 255")
    one = Window.partitionBy("byte")
    two = Window.partitionBy("pair")
    backoff = (known.withColumns({"byte": byte, "pair": F.shiftright("short", 8)})
               .join(known.agg(F.sum("kinds").alias("all")).hint("broadcast"))
               .withColumn("single", F.sum("kinds").over(one) / F.col("all"))
               .withColumn("backoff", (F.col("kinds") - DISCOUNT + DISCOUNT * F.count("*").over(two) * F.col("single"))
                           / F.sum("kinds").over(two)).select("short", "backoff"))
    joined = counts.join(stored(backoff, "backoff"), "short")
    context = Window.partitionBy("context")

    def probability(count):
        total, kinds = F.sum(count).over(context), F.sum(F.when(F.col(count) > 0, 1).otherwise(0)).over(context)
        seen = (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * F.col("backoff")) / total
        return F.when(total > 0, seen).otherwise(F.col("backoff"))

    ratio = F.ln(probability("toxic")) - F.ln(probability("ordinary"))
    return joined.select("gram", ratio.alias("ratio"))


def _evidence(shared):
    """Replaces the first column, a text, by its evidence in the last place."""
    def run(batches):
        grams, ratios = shared.value
        for batch in slices(batches):
            words = _words(batch.column(0))
            _, at, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            evidence = np.zeros(batch.num_rows)
            if len(at) and len(grams):
                wanted = byte_grams(words.data, words.starts[at], words.ends[at])
                place = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
                found = np.where(grams[place] == wanted, ratios[place], 0.0)
                lengths = words.ends[at] - words.starts[at] + 1
                evidence = best_stretch(np.add.reduceat(found, np.cumsum(lengths) - lengths)[word], words.offsets)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(evidence)], [batch.schema.names[1], "evidence"])
    return run


def best_stretch(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Highest mean of ``STRETCH`` neighbouring values of each text (a shorter text: of all, as if
    filled up with zeros); 0 for a text without values."""
    counts = np.diff(offsets)
    sums = np.append(0.0, np.cumsum(values, dtype=np.float64))
    windows = np.maximum(counts - STRETCH + 1, np.minimum(counts, 1))
    first = ragged(offsets[:-1], windows)
    last = np.minimum(first + STRETCH, np.repeat(offsets[1:], windows))
    result, filled = np.zeros(len(counts)), counts > 0
    if filled.any():
        starts = (np.cumsum(windows) - windows)[filled]
        result[filled] = np.maximum.reduceat((sums[last] - sums[first]) / STRETCH, starts)
    return result


def fit_logistic(evidence: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, lightly regularised."""
    if not len(label) or label.min() == label.max():
        share = float(np.mean(label)) if len(label) else 0.0
        return 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9)))
    scale = float(evidence.std()) or 1.0
    x = np.stack([evidence / scale, np.ones(len(evidence))], axis=1)
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (label - p) - 1e-3 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
    return float(weights[0] / scale), float(weights[1])
