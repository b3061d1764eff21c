"""Near-duplicate documents by order min-hash and banded alignment.

Order min-hash samples, under several hash functions, the two smallest word 5-grams of a text,
each labelled with how often it occurred before, and keeps them in text order. Two texts with
few edits between them mostly agree on such samples; texts that share the same phrases in
another order do not. Texts that agree on a band of samples are aligned word by word.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from loanbook.llm.components import link_components
from loanbook.llm.sieve import build_sieve, passes
from loanbook.llm.storage import keyed, stored
from loanbook.llm.text_arrays import hash_words, mix, ragged, release_memory, slices

SHINGLE = 5
#: In bands of more texts than this, only those that share rare words are compared.
CROWDED = 32
#: Rare words are looked for in runs of this many.
RUN = 2
#: Texts that share even their rare words are compared in blocks of at most about this many words. A short text counts as
#: one of 200, for what it takes beside its words.
BLOCK_WORDS = 1 << 18
#: Smaller groups of such texts are cut into up to this many blocks, to share the work among tasks.
SPREAD = 16
_BAG_BITS = np.uint64(10)
_SLOT_BITS = np.uint64(20)
_PLACE_BITS = np.uint64(20)


def shingles(words, size: int):
    """The places of the texts of ``size`` words or more, how many runs of ``size`` words each has, and a hash of
    every run and of how often it occurred before in its text."""
    counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    filled = np.flatnonzero(counts)
    counts = counts[filled]
    at = ragged(words.offsets[:-1][filled], counts)
    text = np.repeat(np.arange(len(filled), dtype=np.uint64), counts)
    grams = np.zeros(len(at), np.uint64)
    for place in range(size):
        grams = mix(grams + words.hashes[at + place])
    keyed = mix(grams + text * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keyed, kind="stable")  # equal shingles of a text side by side, in text order
    runs = np.flatnonzero(np.append(True, np.diff(keyed[order]) != 0)[:len(at)])
    label = np.empty(len(at), np.uint64)
    label[order] = np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))
    return filled, counts, mix(grams + label * np.uint64(0xA0761D6478BD642F))


def sketch(words, bands: int, rows: int) -> np.ndarray:
    """``bands`` hashes per text, each of ``rows`` order min-hash samples; texts without a
    shingle get zeros."""
    filled, counts, grams = shingles(words, SHINGLE)
    result = np.zeros((len(words.offsets) - 1, bands), np.uint64)
    if not len(filled):
        return result
    firsts = np.cumsum(counts) - counts
    place = np.arange(len(grams), dtype=np.uint64) - np.repeat(firsts, counts).astype(np.uint64)
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    place &= low  # beyond a million words places repeat, which only blurs the order
    two = counts > 1
    for band in range(bands):
        total = np.zeros(len(filled), np.uint64)
        for row in range(rows):
            factor = mix(np.array([band * rows + row + 1], np.uint64))[0] | np.uint64(1)
            ranked = (grams * factor) & ~low | place
            first = np.minimum.reduceat(ranked, firsts)
            spot = firsts + _spot(ranked, first, firsts, counts, low)
            ranked[spot] = np.uint64(0xFFFFFFFFFFFFFFFF)
            second = np.where(two, np.minimum.reduceat(ranked, firsts), first)
            swapped = (second & low) < (first & low)
            ahead, behind = np.where(swapped, second, first), np.where(swapped, first, second)
            total = mix(total + (ahead >> _PLACE_BITS)) + (behind >> _PLACE_BITS)
        result[filled, band] = mix(total + np.uint64(band))
    return result


def _spot(ranked, smallest, firsts, counts, low):
    """Place of each text's smallest value."""
    spot = (smallest & low).astype(np.int64)
    for i in np.flatnonzero(counts > int(low)):  # places do not tell where in a text this long
        spot[i] = np.argmin(ranked[firsts[i]:firsts[i] + counts[i]])
    return spot


def rare_runs(words, common: np.ndarray, similarity: float) -> pa.ListArray:
    """Keys per text of which any two texts with ``similarity`` of their words aligned share one.

    An edit changes at most ``RUN`` runs of ``RUN`` words. So of more runs than the allowed edits can change, one
    is also in the other text; each text takes its rarest, by the counts in ``common``. Texts in which
    the edits could change every run share the key 0.
    """
    filled, counts, grams = shingles(words, RUN)
    edits = (np.diff(words.offsets)[filled] * (1 / similarity - 1) + 1e-6).astype(np.int64)
    text = np.repeat(filled, counts)
    order = np.lexsort((grams, common[grams >> np.uint64(64) - _SLOT_BITS], text))
    rank = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    rarest = order[rank <= np.repeat(edits * RUN, counts)]
    open_to_all = np.setdiff1d(np.arange(len(words.offsets) - 1), filled[edits * RUN < counts])
    text, keys = np.append(text[rarest], open_to_all), np.append(grams[rarest], np.zeros(len(open_to_all), np.uint64))
    order = np.argsort(text, kind="stable")
    ends = np.searchsorted(text[order], np.arange(len(words.offsets)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order].view(np.int64)))


def edit_similarity(a: list, b: list, least: float) -> float:
    """1 - edits / length of the longer list, or 0.0 if that is below ``least``.

    Bit-parallel alignment inside a diagonal band as wide as the allowed edits (Hyyrö, 2003): an
    integer holds the differences between neighbouring cells of one column of the band.
    """
    if len(a) < len(b):
        a, b = b, a
    n, m = len(a), len(b)
    band = int(n * (1 - least) + 1e-9)
    if not n:
        return 1.0
    if n - m > band:
        return 0.0
    places = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    mask, top = (1 << 2 * band + 1) - 1, 1 << 2 * band
    plus, minus = mask >> band << band, 0
    edits, edge = band, top >> 1
    for j, word in enumerate(b):
        equal = places.get(word, 0)
        equal = (equal >> j - band if j >= band else equal << band - j) & mask
        diagonal = ((equal & plus) + plus ^ plus | equal | minus) & mask
        right_plus = minus | ~(diagonal | plus) & mask
        right_minus = diagonal & plus
        if j < n - band:
            edits += not diagonal & top
            if edits > 2 * band + m - n:
                return 0.0
        else:
            edits += bool(right_plus & edge) - bool(right_minus & edge)
            edge >>= 1
        diagonal >>= 1
        plus = right_minus | ~(diagonal | right_plus) & mask
        minus = diagonal & right_plus
    return 1 - edits / n if edits <= band else 0.0


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8,
                    bands: int = 75, rows: int = 1) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` and ``links``.

    ``class_id`` is the smallest id among the documents it is linked with, directly or through
    others; alone, it is the document's own. Two documents are linked if their words are equal
    or at least ``similarity`` of them align; letter case and punctuation do not count, and all
    texts without a word are equal. ``links`` counts a document's verified links to other texts.
    Pairs are found by samples of their 5-word shingles: nearly all with up to 15 % of the words changed,
    and over nine in ten with 20 %.

    Equal texts are first reduced to one, and each text is compared with the smallest id of most of its bands,
    so a group of n copies costs n comparisons and never sits in one task. Then texts of one band
    that are still in different classes are compared with each other. Further links within a
    class would not change it; they are not looked for and not counted. Rows with null ids get
    the class of an equal text that has one, else null.
    """
    def sketches(batches):
        for batch in slices(batches):
            words = hash_words(pc.utf8_lower(pc.fill_null(batch.column(1), "")))
            counts = np.diff(words.offsets)
            order = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.offsets[:-1], counts).astype(np.uint64)
            whole = [np.append(np.uint64(0), np.cumsum(mix(words.hashes ^ mix(order + np.uint64(salt)))))[words.offsets]
                     for salt in (1, 1 << 40)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.diff(w).astype(np.int64)) for w in whole), pa.array(counts),
                 _lists(sketch(words, bands, rows))], ["id", "text1", "text2", "words", "bands"])

    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = stored(texts.mapInArrow(sketches, "id long, text1 long, text2 long, words long, bands array<long>"), "sketches")
    same = ["text1", "text2"]
    repeated = stored(sketched.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                      .where("copies > 1").drop("copies"), "repeated-texts")
    known = stored(sketched.join(repeated, same, "left")
                   .select("id", F.coalesce("first", "id").alias("text_id"), "words", "bands"), "distinct-texts")

    members = known.where("id = text_id").select("id", "words", F.explode("bands").alias("key")).where("key != 0")
    heads = (members.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last"), F.min_by("words", "id").alias("head_words"))
             .where("head < last").drop("last"))
    alike = (F.col("id") != F.col("head")) & _similar_length("words", "head_words", similarity)
    shared = stored(members.join(stored(heads, "band-heads"), "key").groupBy("id").agg(
        F.max("words").alias("words"), F.collect_set("key").alias("bands"), F.mode(F.when(alike, F.col("head")), True).alias("head")),
        "shared-bands")
    links = stored(_aligned(texts, shared.where("head is not null").select("id", "head"), similarity), "links")
    links = _link_classes(texts, shared.drop("head"), links, similarity)

    classes = link_components(links, "id", "head")
    degree = (links.select(F.explode(F.array("id", "head")).alias("text_id")).groupBy("text_id")
              .agg(F.count("*").alias("links")))
    classes = stored(classes.join(degree, classes["node"] == degree["text_id"]).select(
        "text_id", "component", "links"), "text-classes")
    return (known.select("id", "text_id").join(classes, "text_id", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("component", "text_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def _similar_length(a, b, similarity):
    """Whether two numbers of words are near enough for ``similarity`` of them to align."""
    return F.greatest(a, b) - F.least(a, b) <= F.greatest(a, b) * (1 - similarity) + 1e-9


def _lists(rows):
    """A list per row of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()),
                                    pa.array(rows.astype(np.int64).ravel()))


def _link_classes(texts, shared, links, similarity):
    """``links`` and those between texts that share a band but are in different classes.

    First, texts outside a band's largest class are compared with the first text of that class. Those still apart
    are compared with all others of the band. In a crowded band, such as that of a passage which many texts quote,
    pairs that share none of their rare words cannot be similar and are left out. Where many texts share rare words too,
    as copies of one text with many edits do, they are compared block by block, and only similar pairs leave a task.
    """
    classes = link_components(links, "id", "head")
    placed, bands = _mixed_bands(shared, classes)
    outside = (placed.join(bands, "key").where(F.col("class") != F.col("top.class"))
               .select("id", "words", F.col("top.first.id").alias("head"), F.col("top.first.words").alias("head_words"))
               .where(_similar_length("words", "head_words", similarity)).select("id", "head").distinct())
    links = stored(links.unionByName(_aligned(texts, stored(outside, "candidate-pairs"), similarity)), "links")

    classes = link_components(links, "id", "head")
    placed, bands = _mixed_bands(shared, classes)
    crowded = F.col("texts") > CROWDED
    pairs = _across(placed, bands.where(~crowded), similarity)
    crowd = stored(placed.join(bands.where(crowded), "key", "left_semi").select("id").distinct(), "crowded-texts")
    if crowd.isEmpty():
        return stored(links.unionByName(_aligned(texts, stored(pairs, "candidate-pairs"), similarity)), "links")
    crowd = stored(_texts_of(texts, crowd), "crowded-texts")
    placed, runs = _mixed_bands(_rare_runs(crowd, similarity), classes)
    pairs = pairs.unionByName(_across(placed, runs.where(~crowded), similarity)).distinct()
    found = _aligned(texts, stored(pairs, "candidate-pairs"), similarity)
    dense = _aligned_in_blocks(crowd, placed, runs.where(crowded), similarity)
    return stored(links.unionByName(found.unionByName(dense).distinct()), "links")


def _mixed_bands(shared, classes):
    """The texts of all bands with their ``class``, and the bands that hold several classes: how many ``texts`` each has
    and its ``top``, the largest class and the ``first`` text of that."""
    classes = classes.select(F.col("node").alias("id"), F.col("component").alias("class"))
    placed = stored(shared.join(classes, "id", "left").select("id", "words", "bands", F.coalesce("class", "id").alias("class")),
                    "placed-texts").select(F.explode("bands").alias("key"), "id", "words", "class")
    bands = (placed.groupBy("key", "class").agg(F.count("*").alias("texts"), F.min(F.struct("id", "words")).alias("first"))
             .groupBy("key").agg(F.max(F.struct("texts", "class", "first")).alias("top"), F.sum("texts").alias("texts"),
                                 F.count("*").alias("classes")).where("classes > 1"))
    return placed, stored(bands, "mixed-bands")


def _across(placed, bands, similarity):
    """Pairs of texts that share one of the ``bands`` but no class."""
    others = (placed.join(bands, "key").where(F.col("class") != F.col("top.class"))
              .select("key", F.col("id").alias("other"), F.col("class").alias("other_class"), F.col("words").alias("other_words")))
    return (placed.join(others, "key")
            .where((F.col("class") != F.col("other_class")) & _similar_length("words", "other_words", similarity))
            .select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("head")).distinct())


def _aligned_in_blocks(texts, placed, runs, similarity):
    """Similar pairs of texts that share one of the ``runs``, directly or through others, but no class.

    Texts that hang together are dealt into blocks, and a task compares two blocks at a time. So a text is
    copied once per block, however many runs it shares with however many others.
    """
    shared = stored(placed.join(runs, "key").select("id", "class", F.col("top.first.id").alias("head"), "words").distinct(),
                    "dense-texts")
    groups = link_components(shared.select("id", "head").distinct(), "id", "head")
    members = stored(shared.select("id", "class", "words").distinct().join(groups.withColumnRenamed("node", "id"), "id"),
                     "dense-groups")
    spread = F.least(F.ceil(F.count("*") / CROWDED), F.lit(SPREAD))
    needed = F.ceil(F.sum(F.greatest("words", F.lit(200))) / BLOCK_WORDS)
    sizes = members.groupBy("component").agg(F.greatest(spread, needed).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .join(texts, "id").select("component", "block", "id", "class", "text", other.alias("other")))

    def align(block):
        block = block.sort_by("id")
        words = hash_words(pc.utf8_lower(block.column("text").combine_chunks()))
        ids, classes, own = (block.column(c).to_numpy() for c in ("id", "class", "block"))
        pairs = np.array(list(similar_pairs(words, classes, own, similarity)), np.int64).reshape(-1, 2)
        release_memory()
        return pa.table({"id": ids[pairs[:, 1]], "head": ids[pairs[:, 0]]})

    return (dealt.groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .applyInArrow(align, "id long, head long"))


def similar_pairs(words, classes: np.ndarray, blocks: np.ndarray, similarity: float):
    """Places of all pairs of similar texts of different ``classes``; of two ``blocks``, only pairs across them.

    Words are first counted by a part of their hash: texts with too few words in common cannot be similar.
    """
    counts = np.diff(words.offsets)
    slots = np.repeat(np.arange(len(counts)), counts) << int(_BAG_BITS) | (words.hashes >> np.uint64(64) - _BAG_BITS).astype(np.int64)
    bags = np.bincount(slots, minlength=len(counts) << int(_BAG_BITS)).reshape(len(counts), -1).astype(np.int32)
    hashes = [words.hashes[i:j] for i, j in zip(words.offsets, words.offsets[1:])]
    across = len(np.unique(blocks)) > 1
    for i in range(len(counts)):
        longest = np.maximum(counts[i], counts[i + 1:])
        near = (classes[i + 1:] != classes[i]) & (longest - np.minimum(counts[i], counts[i + 1:]) <= longest * (1 - similarity) + 1e-9)
        if across:
            near &= blocks[i + 1:] != blocks[i]
        others = np.flatnonzero(near)
        both = np.minimum(bags[i], bags[i + 1 + others]).sum(axis=1)
        for j in i + 1 + others[longest[others] - both <= longest[others] * (1 - similarity) + 1e-9]:
            if may_align(hashes[i], hashes[j], similarity) and edit_similarity(hashes[i].tolist(), hashes[j].tolist(), similarity) > 0:
                yield i, j


def _rare_runs(texts, similarity):
    """Every text's number of words and, as ``bands``, keys of which any two similar texts share one."""
    def counted(batches):
        for batch in slices(batches):
            runs = shingles(hash_words(pc.utf8_lower(batch.column(1))), RUN)[2]
            slots, counts = np.unique(runs >> np.uint64(64) - _SLOT_BITS, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(counts)], ["slot", "runs"])

    slots = texts.mapInArrow(counted, "slot long, runs long").groupBy("slot").agg(F.sum("runs").alias("runs")).toArrow()
    common = np.zeros(1 << int(_SLOT_BITS), np.int64)  # of a fixed size, however many texts there are
    common[slots.column("slot").to_numpy()] = slots.column("runs").to_numpy()
    common = texts.sparkSession.sparkContext.broadcast(common)

    def picked(batches):
        for batch in slices(batches):
            words = hash_words(pc.utf8_lower(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(words.offsets)), rare_runs(
                words, common.value, similarity)], ["id", "words", "bands"])

    return stored(texts.mapInArrow(picked, "id long, words long, bands array<long>"), "rare-runs")


def _texts_of(texts, ids):
    """The texts whose ``id`` is among ``ids``; few others are shuffled to find them."""
    wanted = build_sieve(ids.select(F.xxhash64("id").alias("key")), "key")

    def candidates(batches):
        for batch in batches:
            keys = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.filter(pa.array(passes(wanted.value, keys))).select([0, 1])

    return (texts.where("id is not null").withColumn("key", F.xxhash64("id")).mapInArrow(candidates, "id long, text string")
            .join(ids, "id", "left_semi").dropDuplicates(["id"]))


def _aligned(texts, pairs, similarity):
    """The pairs whose texts are similar."""
    def align(batches):
        for batch in slices(slices(batches, "text"), "head_text"):
            words = [hash_words(pc.utf8_lower(batch.column(c))) for c in (2, 3)]
            a, b = ([w.hashes[i:j] for i, j in zip(w.offsets, w.offsets[1:])] for w in words)
            alike = [may_align(x, y, similarity) and edit_similarity(x.tolist(), y.tolist(), similarity) > 0 for x, y in zip(a, b)]
            yield batch.filter(pa.array(alike, pa.bool_())).select([0, 1])

    candidates = stored(pairs.select(F.explode(F.array("id", "head")).alias("id")).distinct(), "candidates")
    few = stored(_texts_of(texts, candidates), "candidate-texts")
    heads = few.select(F.col("id").alias("head"), F.col("text").alias("head_text"))
    return (pairs.join(few, "id").join(heads, "head").select("id", "head", "text", "head_text")
            .mapInArrow(align, "id long, head long"))


def may_align(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """False if the lists have too few elements in common, in any order, for ``least`` of them to align."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    values, counts = np.unique(both, return_counts=True)
    own = np.bincount(np.searchsorted(values, a), minlength=len(values))
    longest = max(len(a), len(b))
    return longest - np.minimum(own, counts - own).sum() <= longest * (1 - least) + 1e-9


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only one row of every class of near-duplicates: that with the smallest id. Rows that share an id, or
    have none, are still told apart."""
    rows, key = keyed(docs, "documents-to-sketch")
    classes = near_duplicates(rows, key, **options).select(F.col("doc_id").alias(key), "class_id")
    members = stored(rows.select(key, F.col(doc_id).alias("id")).join(classes, key), "class-members")
    order = F.struct(F.col("id").isNull(), "id", key)
    kept = members.groupBy("class_id").agg(F.min_by(key, order).alias("kept"))
    dropped = members.join(kept, "class_id").where(F.col(key) != F.col("kept")).select(key)
    return rows.join(stored(dropped, "dropped-copies"), key, "left_anti").select(docs.columns)
