"""Quality of documents by logistic regression on hashed word n-grams.

The words of a text, its runs of punctuation, and marks for how far back each word occurred before are
hashed, alone and in pairs, into a fixed number of features. Weights are learned one document at a
time by follow-the-regularised-leader updates, which leave features that tell nothing at exactly
zero; a document's score is the sparse dot product of its features with them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loanbook.llm.storage import stored
from loanbook.llm.text_arrays import PUNCTUATION, WHITESPACE, hash_words, mix, slices

#: Weights sent to every task: two to the power of this many.
FEATURE_BITS = 20
#: Documents that one task learns from.
SHARE = 5000
#: Every byte that is no ASCII punctuation: what is left between them are runs of symbols.
_NO_SYMBOLS = bytes(b for b in range(256) if b not in PUNCTUATION or b in WHITESPACE)


def score_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                    max_labelled: int = 40_000, epochs: int = 3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) per document.

    Documents whose crc32(id) mod 3 is 1 are held out: no label of theirs is used. Of the other labelled ones,
    at most ``max_labelled``, taken by hash, are learned from, ``epochs`` times in another order. All texts are scored whole;
    null and empty ones have only the feature that every text has. Labels other than 0 and 1 teach nothing; without any
    label, scores are 0.5. A null id is never held out and has no label. Rows with one id are scored by their own texts;
    other columns do not matter.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    sample = (known.where(F.col("label").isin(0, 1) & ~held_out & F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled))
    learned = learn_weights(texts.join(F.broadcast(stored(sample, "labelled-sample")), "doc_id"), epochs)
    weights = docs.sparkSession.sparkContext.broadcast(learned)

    def score(batches):
        for batch in slices(batches):
            rows, features, values = text_features(batch.column(1))
            sums = np.bincount(rows, values * weights.value[features], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-sums)))], ["doc_id", "score"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"doc_id {kind}, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of every feature of every text, by row. Values grow with the root of a feature's
    count, and their squares add up to 1 per text, so that length does not count."""
    every = np.arange(len(texts), dtype=np.int64)
    parts = [(every, np.zeros(len(texts), np.uint64))]
    for salt, separators in enumerate((PUNCTUATION, _NO_SYMBOLS)):
        words = hash_words(texts, separators)
        row = np.repeat(every, np.diff(words.offsets))
        streams = [words.hashes] if salt else [words.hashes, _distances(row, words.hashes)]
        for i, stream in enumerate(streams):
            single = mix(stream + np.uint64(2 * salt + i + 1))
            together = row[1:] == row[:-1]
            parts += [(row, single), (row[1:][together], mix(single[:-1] * np.uint64(3) + single[1:])[together])]
    rows = np.concatenate([p[0] for p in parts])
    features = (np.concatenate([p[1] for p in parts]) & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)
    keys, counts = np.unique(rows << FEATURE_BITS | features, return_counts=True)
    rows, features = keys >> FEATURE_BITS, keys & (1 << FEATURE_BITS) - 1
    return rows, features, np.sqrt(counts / np.bincount(rows, counts, minlength=len(texts))[rows])


def _distances(row, hashes):
    """For each word, how many words ago it occurred in its text, to the power of two below; 0: never."""
    order = np.lexsort((hashes, row))
    again = (row[order][1:] == row[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    distance = np.zeros(len(row), np.uint64)
    distance[order[1:][again]] = np.log2(np.diff(order)[again]).astype(np.uint64) + np.uint64(1)
    return distance


def learn_weights(labelled: DataFrame, epochs: int = 3, rate: float = 1.0, l1: float = 0.02, l2: float = 0.0) -> np.ndarray:
    """Weights learned from ``text`` and ``label`` of documents with a ``doc_id``.

    Updates depend on each other, so the documents are dealt into shares of about ``SHARE``. One task learns from
    each, reading it as a stream, and the weights of all shares are averaged.
    """
    def featurize(batches):
        for batch in slices(batches):
            rows, features, values = text_features(batch.column(1))
            ends = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.ListArray.from_arrays(ends, pa.array(features.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(values.astype(np.float32)))], ["key", "label", "features", "values"])

    def learn(batches):
        share, learner = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column(0)[i].as_py() != share:
                    if learner:
                        yield learner.learned()
                    share, learner = batch.column(0)[i].as_py(), Learner(1 << FEATURE_BITS, rate, l1, l2)
                features, values = (batch.column(c)[i].values.to_numpy() for c in (2, 3))
                learner.update(features, values, batch.column(1)[i].as_py())
        if learner:
            yield learner.learned()

    examples = stored(labelled.select(F.xxhash64("doc_id").alias("key"), "text", "label")
                      .mapInArrow(featurize, "key long, label int, features array<int>, values array<float>"), "examples")
    shares = max(1, round(examples.count() / SHARE))
    rounds = (examples.withColumn("share", F.pmod(F.xxhash64("key"), F.lit(shares)))
              .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))))
    learned = (rounds.repartition(shares, "share").sortWithinPartitions("share", "epoch", F.xxhash64("epoch", "key"), "key")
               .select("share", "label", "features", "values").mapInArrow(learn, "feature long, weight double"))
    learned = stored(learned.groupBy("feature").agg(F.sum("weight").alias("weight")), "weights").toArrow()
    weights = np.zeros(1 << FEATURE_BITS)
    weights[learned.column("feature").to_numpy()] = learned.column("weight").to_numpy() / shares
    return weights


class Learner:
    """Follow-the-regularised-leader learning of a logistic regression, with a learning rate per feature."""

    def __init__(self, size: int, rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, features: np.ndarray) -> np.ndarray:
        pull = self.pull[features]
        free = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -free / ((1 + np.sqrt(self.squares[features])) / self.rate + self.l2)

    def learned(self) -> pa.RecordBatch:
        """All weights that are not zero."""
        weights = self.weights(np.arange(len(self.pull)))
        used = np.flatnonzero(weights)
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["feature", "weight"])

    def update(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Learn from one document; no feature may occur twice."""
        weights = self.weights(features)
        slope = (1 / (1 + np.exp(-(weights @ values))) - label) * values
        squares = self.squares[features]
        self.squares[features] = squares + slope * slope
        self.pull[features] += slope - (np.sqrt(self.squares[features]) - np.sqrt(squares)) / self.rate * weights
