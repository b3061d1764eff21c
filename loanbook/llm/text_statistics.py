"""Counts over the words and lines of a text, as Spark expressions.

A word is a run of characters other than ASCII white space, as in ``[^\\x20\\x09-\\x0D]+``.
"""

from pyspark.sql import Column, functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8


def text_counts(text: Column) -> Column:
    """Struct of ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in ``WINDOW``-word
    windows that the text has twice or more, the first included). A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    letters = F.regexp_replace(text, SPACE, "")

    def counts(words):
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(letters).cast("long").alias("word_chars"),
            (F.length(letters) - F.length(F.regexp_replace(text, SPACE + "|" + SYMBOLS, ""))).cast("long")
            .alias("n_symbols"),
            _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.when(F.size(words) > WINDOW, _once(F.transform(words, lambda word: F.xxhash64(word)), _repeated_words))
            .otherwise(0).cast("long").alias("n_repeat_words"))

    return _once(F.filter(F.split(text, SPACE), lambda word: word != ""), counts)


def _once(value, function):
    """``function(value)`` with ``value`` computed once, however often the function uses it."""
    return F.element_at(F.transform(F.array(value), function), 1)


def _repeated_words(words):
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[words[i + k] for k in range(WINDOW)]))
    return _once(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))


def _covered(windows):
    """Words under windows whose hash occurs twice or more."""
    placed = F.sort_array(F.transform(windows, lambda hash, place: F.struct(hash.alias("hash"), place.alias("place"))))
    repeated = _once(placed, lambda w: F.filter(w, lambda x, i: (
        (F.get(w, i - 1)["hash"] == x["hash"]) | F.coalesce(F.get(w, i + 1)["hash"] == x["hash"], F.lit(False)))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["place"])), zero,
        lambda done, place: F.struct((place + WINDOW).alias("end"),
                                     (done["total"] + F.least(F.lit(WINDOW), place + WINDOW - done["end"])).alias("total")),
        lambda done: done["total"])
