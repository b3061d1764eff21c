"""Quality scores on held-out documents, and features and updates against their definitions."""

import zlib

import numpy as np
import pyarrow as pa

from loanbook.llm import quality_classifier


def invented_documents(spark, words, count):
    """Made-up documents, a quarter of them spoiled by symbols or by one line over and over."""
    docs, labels = [], []
    for i in range(count):
        text = words(80, i)
        if i % 8 == 0:
            text = text.replace(" ", " | ")
        elif i % 8 == 4:
            text = "\n".join([words(9, i)] * 9)
        docs.append((i, text))
        labels.append((i, int(i % 4 > 0)))
    return docs, spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_documents_are_told_apart(spark, documents, words):
    rows, labels = invented_documents(spark, words, 1200)
    rows += [(5000, None), (5001, ""), (None, words(50, 3)), (5002, words(30_000, 4)), (3, rows[3][1])]
    found = quality_classifier.score_documents(documents(rows), labels).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    tested = [r for r in found if r.held_out and r.doc_id < 1200]
    assert len(tested) > 300 and np.mean([r.predicted == (r.doc_id % 4 > 0) for r in tested]) > 0.97


def test_held_out_labels_teach_nothing(spark, documents, words):
    rows, labels = invented_documents(spark, words, 200)
    turned = labels.selectExpr("doc_id", "case when crc32(cast(cast(doc_id as string) as binary)) % 3 = 1 "
                                         "then 1 - quality else quality end as quality")
    scores = [{r.doc_id: r.score for r in quality_classifier.score_documents(documents(rows), x).collect()} for x in (labels, turned)]
    assert scores[0] == scores[1]


def test_without_labels_every_score_is_even(spark, documents):
    labels = spark.createDataFrame([(1, None), (2, 7)], "doc_id long, quality int")
    found = quality_classifier.score_documents(documents([(1, "a b"), (2, None)]), labels).collect()
    assert [(r.score, r.predicted) for r in found] == [(0.5, 1)] * 2
    assert quality_classifier.score_documents(documents([]), labels).isEmpty()


def test_features_have_length_one_and_belong_to_their_text():
    texts = ["a b a b !!", "", "a b a b !!", None, "x"]
    rows, features, values = quality_classifier.text_features(pa.array(texts))
    lengths = np.bincount(rows, values**2)
    assert np.allclose(lengths, 1) and len(lengths) == len(texts)
    assert (features[rows == 0] == features[rows == 2]).all() and (rows == 1).sum() == (rows == 3).sum() == 1


def test_updates_follow_the_regularised_leader():
    """The weights minimise all slopes so far plus both penalties and the distance to earlier weights."""
    learner, pick = quality_classifier.Learner(4, rate=0.5, l1=0.1, l2=0.2), np.random.default_rng(1)
    slopes, kept, rates = [], [], [np.zeros(4)]
    for step in range(30):
        values, weights = pick.random(4), learner.weights(np.arange(4))
        kept.append(weights)
        slopes.append((1 / (1 + np.exp(-weights @ values)) - step % 2) * values)
        rates.append(np.sqrt(np.sum(np.square(slopes), axis=0)) / 0.5)
        learner.update(np.arange(4), values, step % 2)
    strength = np.diff(rates, axis=0)
    weights = learner.weights(np.arange(4))
    at = np.sum(slopes, axis=0) + np.sum(strength * (weights - np.array(kept)), axis=0) + (0.2 + 1 / 0.5) * weights
    assert (np.abs(at[weights == 0]) <= 0.1 + 1e-9).all()
    assert np.allclose(at[weights != 0], -0.1 * np.sign(weights[weights != 0]))
