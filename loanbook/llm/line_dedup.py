"""Removing lines that repeat an earlier line of the corpus, exactly or up to one word.

Every line emits the hashes of what is left of it when one word is deleted. Two lines are within
one word of each other exactly if they share such a variant: with the deletion at the same
place, one word was replaced; if one line is itself a variant of the other, a word was added.
So comparing a line with the earliest line that emits the same key finds an earlier neighbour
whenever there is one, and no pairs within a group are needed.
"""

from pyspark.sql import DataFrame, Window, functions as F

from loanbook.llm.storage import shielded, stored

SPACE = r"[\x20\x09-\x0D]+"


@shielded("doc_id", "text")
def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 5) -> DataFrame:
    """``docs`` with every line removed that has an earlier line within one word of it; adds
    ``removed_lines``.

    Earlier means a smaller ``doc_id``, or the same and further up. Words are compared as written,
    white space between them does not count, and lines of fewer than ``min_words`` words always
    stay. A null text stays null; rows with equal or null ids are taken for one document each
    time they occur, so their lines are removed only for lines of other documents or further up.
    """
    place = F.struct("_id", "_place")
    lines = (_lines(docs, doc_id, text).select("_id", "_place", "_key", _words(F.col("_line")).alias("_words"))
             .where(F.size("_words") >= min_words))
    lines = stored(lines.select("_id", "_place", "_key", F.size("_words").alias("_n"),
                                _halves(F.col("_words")).alias("_halves")), "lines")
    distinct = stored(lines.groupBy("_key").agg(F.min(place).alias("_first"), F.count("*").alias("_copies")),
                      "distinct-lines")
    near = _near_earlier(_fetch(_lines(docs, doc_id, text), _with_common_half(lines, distinct)))
    # of a repeated line the first stays, of a line near an earlier one none
    repeated = stored(distinct.where("_copies > 1").select("_key", F.col("_first").alias("_kept"))
                      .unionByName(near, allowMissingColumns=True), "repeated-lines")
    removed = stored(_likely(lines.select("_id", "_place", "_key"), repeated, "_key").join(repeated, "_key")
                     .where(F.col("_kept").isNull() | (place != F.col("_kept")))
                     .groupBy("_id").agg(F.collect_set("_place").alias("_removed")), "removed-lines")

    docs = docs.drop("removed_lines").withColumn("_id", F.col(doc_id))
    kept = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("_removed", at))
    gone = F.col("_removed").isNotNull()
    changed = (_likely(docs, removed, "_id").join(removed, "_id", "left")
               .withColumn(text, F.when(gone, F.array_join(kept, "\n")).otherwise(F.col(text)))
               .withColumn("removed_lines", F.when(gone, F.size("_removed")).otherwise(0)))
    same = _likely(docs, removed, "_id", but=True).withColumn("removed_lines", F.lit(0))
    return changed.drop("_removed").unionByName(same).drop("_id")


def _lines(docs, doc_id, text):
    """Every line with its place in the document and a hash."""
    return (docs.select(F.col(doc_id).alias("_id"), F.posexplode(F.split(text, "\n")).alias("_place", "_line"))
            .withColumn("_key", F.xxhash64("_line")))


def _words(line):
    return F.split(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), SPACE)


def _likely(rows, keys, column, but=False):
    """The rows whose ``column`` occurs in ``keys`` and few others; with ``but``, all the others.

    Joining only these moves little data. The test is a bitmap of the keys' hashes, which is small
    enough to broadcast whatever their number: at most 2^20 rows of 64 bits.
    """
    mixed = F.xxhash64(column)
    slot = F.shiftrightunsigned(mixed, 44)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(mixed, F.lit(64)).cast("int"))
    bitmap = stored(keys.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits")), "key-bitmap")
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return (rows.withColumn("_slot", slot).join(F.broadcast(bitmap), "_slot", "left")
            .where(~found if but else found).drop("_slot", "_bits"))


def _halves(words):
    """Hashes of the first and last half of a line.

    One changed word leaves the half before or after it whole. A line meets longer and shorter
    lines, so both ways to halve an even number of words are needed.
    """
    n = F.size(words)
    sizes = [F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")]
    keys = [F.xxhash64(F.lit(end), size, F.slice(words, start, size)) for size in sizes
            for end, start in (("first", F.lit(1)), ("last", n - size + 1))]
    return F.when(sizes[0] == sizes[1], F.array(*keys[:2])).otherwise(F.array(*keys))


def _with_common_half(lines, distinct):
    """The lines that share a half with another line, and where the words outside it lie.

    Only these can have a neighbour, and it differs outside the common half, so only variants
    that lack a word from ``_low`` to ``_high`` need to be made.
    """
    keyed = lines.select("_key", "_n", F.posexplode("_halves").alias("_which", "_half"))
    shared = stored(keyed.groupBy("_half").agg(F.min("_key").alias("_least"), F.max("_key").alias("_most"))
                    .where("_least < _most").select("_half"), "common-halves")
    size = F.expr("if(_which < 2, _n - 1, _n) div 2")
    is_first = F.col("_which") % 2 == 0
    common = stored(_likely(keyed, shared, "_half").join(shared, "_half").groupBy("_key").agg(
        F.min(F.when(is_first, size).otherwise(0)).alias("_low"),
        F.max(F.when(is_first, F.col("_n")).otherwise(F.col("_n") - size)).alias("_high")), "lines-with-common-half")
    return stored(_likely(distinct, common, "_key").join(common, "_key").drop("_copies"), "wanted-lines")


def _fetch(lines, wanted):
    """The words of the lines in ``wanted``, each from its first place."""
    return stored(_likely(lines, wanted, "_key").join(wanted, "_key").where(F.struct("_id", "_place") == F.col("_first"))
                  .select("_key", "_first", "_low", "_high",
                          F.transform(_words(F.col("_line")), lambda word: F.xxhash64(word)).alias("_words"))
                  .dropDuplicates(["_key"]), "variant-lines")


def _near_earlier(lines):
    """``_key`` of the lines with an earlier line at a distance of one word."""
    # Hashes before and after each word are running sums, so a variant costs the same in any line.
    word = lines.select("_key", "_first", "_low", "_high", F.size("_words").alias("_n"), F.posexplode("_words").alias("_at", "_word"))
    in_line = Window.partitionBy("_key").orderBy("_at")
    before, after = (in_line.rowsBetween(Window.unboundedPreceding, -1), in_line.rowsBetween(1, Window.unboundedFollowing))
    here = F.shiftrightunsigned(F.xxhash64("_word", "_at"), 20)  # 44 bits: sums can't overflow
    moved = F.shiftrightunsigned(F.xxhash64("_word", F.col("_at") - 1), 20)
    rest = F.coalesce(F.sum("_here").over(before), F.lit(0)) + F.coalesce(F.sum("_moved").over(after), F.lit(0))
    variants = (word.withColumns({"_here": here, "_moved": moved})
                .select("_key", "_first", "_low", "_high", "_n", "_at", "_here", rest.alias("_rest")))
    whole = variants.groupBy("_key", "_first", "_n").agg(F.sum("_here").alias("_rest"))
    variants = variants.where("_at >= _low and _at < _high")
    replaced = variants.select("_key", "_first", F.xxhash64("_rest", F.col("_n") - 1, "_at").alias("_variant"),
                               F.lit("replaced").alias("_kind"))
    shorter = variants.select("_key", "_first", F.xxhash64("_rest", F.col("_n") - 1).alias("_variant"),
                              F.lit("shorter").alias("_kind"))
    itself = whole.select("_key", "_first", F.xxhash64("_rest", "_n").alias("_variant"), F.lit("itself").alias("_kind"))
    keys = stored(replaced.unionByName(shorter).unionByName(itself), "line-variants")

    def earliest(kind):
        return F.min(F.when(F.col("_kind") == kind, F.struct("_first", "_key")))

    groups = stored(keys.groupBy("_variant").agg(earliest("replaced").alias("replaced"), earliest("itself").alias("shorter"),
                                                 earliest("shorter").alias("itself"), F.count("*").alias("_lines"))
                    .where("_lines > 1").drop("_lines"), "variant-groups")
    earlier = F.coalesce(*[F.when(F.col("_kind") == kind, F.col(kind)) for kind in ("replaced", "shorter", "itself")])
    pairs = (_likely(keys, groups, "_variant").join(groups, "_variant").withColumn("_other", earlier).where("_other._first < _first")
             .select("_key", F.col("_other._key").alias("_other")).distinct())
    other = lines.select(F.col("_key").alias("_other"), F.col("_words").alias("_other_words"))
    return (pairs.join(lines.select("_key", "_words"), "_key").join(other, "_other")
            .where(_within_one_word(F.col("_words"), F.col("_other_words")))
            .select("_key").distinct())


def _within_one_word(a, b):
    """Whether two lists are equal but for at most one element replaced, added or left out."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, False).cast("int")  # place of the first difference, from 1
    longest = F.greatest(F.size(a), F.size(b))

    def rest(words, skip):
        return F.slice(words, first + skip, longest)

    return F.when(first == 0, True).when(F.size(a) == F.size(b), rest(a, 1) == rest(b, 1)) \
        .when(F.size(a) == F.size(b) + 1, rest(a, 1) == rest(b, 0)) \
        .when(F.size(b) == F.size(a) + 1, rest(a, 0) == rest(b, 1)).otherwise(False)
