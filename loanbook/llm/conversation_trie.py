"""The prefix trie of conversations that borrow their first turns from others.

A fingerprint of a sequence of turns is a polynomial in a fixed base with the turns' hashes as
coefficients. Such fingerprints form a monoid: that of two sequences one after the other follows
from theirs. So the fingerprint of every prefix of a rebuilt conversation is the product of the borrowed
head and the conversation's own running suffix, and no rebuilt text is ever made. Prefixes with equal
fingerprints are one node of the trie; that they are equal is confirmed on the stored turns.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from loanbook.llm.running import running_totals
from loanbook.llm.storage import stored

#: A word is a run of characters other than white space.
WORD = r"[^\x20\x09-\x0D]+"
#: The four largest primes below 2^31, each with a base: products stay within 64 bits.
MODULI = {2147483647: 1103515245, 2147483629: 1566083941, 2147483587: 1812433253, 2147483579: 1664525017}
#: Turns of a conversation that one task adds up at a time.
PIECE = 4096
#: Bytes of ids that are hashed as one row.
DIGEST_BYTES = 1 << 16

_PRIMES = list(MODULI)
_SUMS = [f"sum{i}" for i in range(len(_PRIMES))]
_NODE = ["depth", "print1", "print2"]


class CollidingFingerprints(RuntimeError):
    """Different turns or prefixes have equal fingerprints; other bases have to be chosen."""


def build_trie(turns: DataFrame, base: Column, borrowed: Column, most_borrowed: int) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all rebuilt conversations, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation is rebuilt from the first
    ``borrowed`` turns (at most ``most_borrowed``) of conversation ``base`` and its own turns after as many;
    both are functions of ``conv_id``. A base with fewer turns lends all it has, a missing one none.
    Turns are ordered by ``turn``, null first; equal numbers in a fixed order by content. Null roles
    and texts are empty, rows with a null id are left out, and repeated rows are repeated turns.

    Nodes: ``conv_id`` (smallest conversation that starts with the node's turns), ``depth`` (0: the root, without
    a turn), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (below, itself included), ``saved_tokens``
    (words not stored twice in its subtree), ``turn_conv_id`` and ``turn_place`` (the stored turn that is its
    last). Ends: ``member``, and ``conv_id`` and ``depth`` of its node. No turns, no nodes.
    """
    numbered = _numbered(turns)
    _check_turns(turns)
    prefixes = stored(_prefixes(numbered, base, borrowed, most_borrowed), "prefixes")

    groups = stored(prefixes.groupBy(*_NODE).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("length").alias("longest"),
        *[f(c).alias(f"{name}_{c}") for c in ("parent1", "parent2", "hash1", "hash2")
          for name, f in (("low", F.min), ("high", F.max))]), "prefix-groups")
    differ = [~F.col(f"low_{c}").eqNullSafe(F.col(f"high_{c}")) for c in ("parent1", "parent2", "hash1", "hash2")]
    if not groups.where(differ[0] | differ[1] | differ[2] | differ[3]).isEmpty():
        raise CollidingFingerprints("different prefixes have one fingerprint")

    # The smallest conversation with a prefix owns its node, so each node counts once in sums over conversations,
    # and a node's subtree is what its conversations own from its depth on.
    owned = groups.select(F.col("owner").alias("conv_id"), "depth", "n_convs", "longest")
    is_own = F.col("n_convs").isNotNull()
    below = running_totals(
        prefixes.join(owned, ["conv_id", "depth"], "left").withColumn("piece", F.expr(f"depth div {PIECE}")),
        "conv_id", "piece", [F.desc("depth")],
        {"saved": F.when(is_own, (F.col("n_convs") - 1) * F.col("words")).otherwise(0),
         "leaves": F.when(is_own & (F.col("longest") == F.col("depth")), 1).otherwise(0),
         "nodes": F.when(is_own, 1).otherwise(0)}, falling=True)
    deeper = F.col("nodes") - is_own.cast("int")
    below = stored(below.withColumn("next_is_own", (F.col("length") > F.col("depth"))
                                    & (deeper == F.col("length") - F.col("depth"))), "below-prefixes")
    subtrees = below.groupBy(*_NODE).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"),
                                         F.sum(F.col("next_is_own").cast("long")).alias("n_children"))
    branches = (below.where(F.col("next_is_own") & ~is_own).join(groups.select(*_NODE, "owner"), _NODE)
                .select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("branched_from")))
    last_turns = below.where(is_own).select("conv_id", "depth", "turn_conv_id", "turn_place")
    nodes = (groups.select(*_NODE, F.col("owner").alias("conv_id"), "n_convs").join(subtrees, _NODE)
             .join(last_turns, ["conv_id", "depth"]).join(branches, ["conv_id", "depth"], "left")
             .select("conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("branched_from", "conv_id")).alias("parent_conv_id"),
                     "n_convs", "n_children", "n_leaves", "saved_tokens", "turn_conv_id", "turn_place"))
    ends = (prefixes.where("depth = length").select(*_NODE, F.col("conv_id").alias("member"))
            .join(groups.select(*_NODE, F.col("owner").alias("conv_id")), _NODE).select("conv_id", "depth", "member"))
    return nodes, ends


def _turn_hashes() -> list[Column]:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return [F.xxhash64(role, text).alias("hash1"), F.xxhash64(text, F.lit(1), role).alias("hash2")]


def _check_turns(turns):
    """Make sure that turns with equal hashes have equal roles and texts."""
    same = turns.select(*_turn_hashes(), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    found = same.groupBy("hash1", "hash2").agg(*[f(c).alias(f"{name}_{c}") for c in ("role", "text")
                                                 for name, f in (("low", F.min), ("high", F.max))])
    if not found.where("low_role != high_role or low_text != high_text").isEmpty():
        raise CollidingFingerprints("different turns have one hash")


def _numbered(turns):
    """The turns without their texts, with their ``place`` in the conversation, from 1."""
    order = [F.asc_nulls_first("turn"), "hash1", "hash2"]
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *_turn_hashes(),
                                                     F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).alias("words"))
    pieces = stored(rows.repartitionByRange("conv_id", *order).withColumn("piece", F.spark_partition_id()), "turn-pieces")
    return stored(running_totals(pieces, "conv_id", "piece", order, {"place": F.lit(1)}), "numbered-turns")


def _power(base: int, prime: int, exponent: Column) -> Column:
    """``base`` to the power of ``exponent`` (below 2^36), modulo ``prime``."""
    result = F.lit(1)
    for shift in range(0, 36, 6):
        factors = F.lit([pow(base, digit << shift, prime) for digit in range(64)]).cast("array<long>")
        result = result * F.get(factors, F.shiftright(exponent, shift).bitwiseAND(F.lit(63)).cast("int")) % prime
    return result


def _coefficient(prime: int, hash1: Column, hash2: Column) -> Column:
    """A turn's hash modulo ``prime``; each half of the hash serves two primes."""
    return F.pmod(hash1 if prime in _PRIMES[:2] else hash2, F.lit(prime))


def _prefixes(numbered, base, borrowed, most_borrowed):
    """A row per conversation and depth: fingerprints of the prefix and of the one before, its last turn's hash, words and
    place of storage, and the length of the whole rebuilt conversation."""
    heads = (numbered.where(F.col("place") <= most_borrowed).groupBy(F.col("conv_id").alias("base"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "hash1", "hash2", "words"))).alias("head")))
    convs = numbered.groupBy("conv_id").agg(F.count("*").alias("turns")).withColumns({"base": base, "skipped": borrowed.cast("long")})
    convs = convs.join(heads, "base", "left").withColumn(
        "head", F.slice(F.coalesce("head", F.array().cast(heads.schema["head"].dataType)), F.lit(1), F.col("skipped").cast("int")))
    lent = F.size("head")
    products = [sum((F.when(F.col("depth") > i, _coefficient(p, F.get("head", F.lit(i))["hash1"], F.get("head", F.lit(i))["hash2"])
                            * pow(b, i, p) % p).otherwise(0) for i in range(most_borrowed)), F.lit(0)) % p for p, b in MODULI.items()]
    convs = stored(convs.select("conv_id", "base", "head", "skipped", lent.alias("lent"),
                                (lent + F.greatest(F.col("turns") - F.col("skipped"), F.lit(0))).alias("length")), "rebuilt")
    shared = (convs.withColumn("depth", F.explode(F.sequence(F.lit(0), F.col("lent"))))
              .withColumn("last", F.get("head", F.col("depth") - 1))
              .select("conv_id", "base", "depth", "lent", "skipped", "length", "last", *[x.alias(n) for x, n in zip(products, _SUMS)]))
    shared = stored(shared, "borrowed-prefixes")
    one_less = [F.pmod(F.col(n) - _coefficient(p, F.col("last.hash1"), F.col("last.hash2")) * _power(b, p, F.col("depth") - 1) % p, F.lit(p))
                for n, (p, b) in zip(_SUMS, MODULI.items())]
    head_rows = shared.select(
        "conv_id", "depth", *_prints("print", [F.col(n) for n in _SUMS]),
        *[F.when(F.col("depth") > 0, c).alias(f"parent{i}") for i, c in enumerate(_prints("parent", one_less), 1)],
        F.col("last.hash1").alias("hash1"), F.col("last.hash2").alias("hash2"), F.coalesce("last.words", F.lit(0)).alias("words"),
        "length", F.when(F.col("depth") > 0, F.col("base")).alias("turn_conv_id"), F.col("last.place").alias("turn_place"))

    skipped = F.least(borrowed.cast("long"), F.lit(most_borrowed))
    terms = [_coefficient(p, F.col("hash1"), F.col("hash2")) * _power(b, p, F.col("place") - skipped - 1) % p for p, b in MODULI.items()]
    own = (numbered.where(F.col("place") > skipped).withColumn("piece", F.expr(f"place div {PIECE}"))
           .withColumns({f"term{i}": t for i, t in enumerate(terms)}))
    own = running_totals(own, "conv_id", "piece", ["place"], {n: F.col(f"term{i}") for i, n in enumerate(_SUMS)})
    whole = (shared.where("depth = lent and length > lent")
             .select("conv_id", "lent", "skipped", "length", *[F.col(n).alias(f"head_{n}") for n in _SUMS],
                     F.explode(F.sequence(F.lit(0), F.expr(f"(skipped + length - lent) div {PIECE}"))).alias("piece")))
    own = own.join(whole, ["conv_id", "piece"])
    lifts = [F.get(F.lit([pow(b, i, p) for i in range(most_borrowed + 1)]), F.col("lent")) for p, b in MODULI.items()]

    def joined(sums):
        """Fingerprints of the head followed by own turns."""
        return [(F.col(f"head_{n}") + lift * F.pmod(s, F.lit(p)) % p) % p for n, s, lift, p in zip(_SUMS, sums, lifts, _PRIMES)]

    own_rows = own.select(
        "conv_id", (F.col("lent") + F.col("place") - F.col("skipped")).alias("depth"),
        *_prints("print", joined([F.col(n) for n in _SUMS])),
        *_prints("parent", joined([F.col(n) - F.col(f"term{i}") for i, n in enumerate(_SUMS)])),
        "hash1", "hash2", "words", "length", F.col("conv_id").alias("turn_conv_id"), F.col("place").alias("turn_place"))
    return head_rows.withColumn("depth", F.col("depth").cast("long")).unionByName(own_rows)


def _prints(name, residues):
    """Four residues below 2^31 as two integers."""
    return [(F.shiftleft(residues[i].cast("long"), 31) + residues[i + 1]).alias(f"{name}{i // 2 + 1}") for i in (0, 2)]


def digest_members(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per node (``conv_id``, ``depth``): SHA-256 of its members' ids, ascending, joined by commas.

    A hash has to see the ids in order. They are sorted and joined into rows of some ten thousand ids by many
    tasks, and only those rows meet in one task, which reads them as a stream.
    """
    node, schema = ["conv_id", "depth"], "conv_id long, depth long, first long, ids binary"
    pieces = (ends.repartitionByRange(*node, "member").sortWithinPartitions(*node, "member").select(*node, "member")
              .mapInArrow(_join_ids, schema))
    pieces = stored(pieces, "member-ids")
    return (pieces.repartition(*node).sortWithinPartitions(*node, "first")
            .mapInArrow(_hash_ids, "conv_id long, depth long, ends_sha256 string"))


def _join_ids(batches):
    node, first, text = None, None, bytearray()
    for batch in batches:
        done = []
        for conv_id, depth, member in zip(*(c.to_pylist() for c in batch.columns)):
            if (conv_id, depth) != node or len(text) >= DIGEST_BYTES:
                if node is not None:
                    done.append((*node, first, bytes(text)))
                node, first, text = (conv_id, depth), member, bytearray()
            text += b",%d" % member if text else b"%d" % member
        yield _rows(done, ["conv_id", "depth", "first", "ids"], [pa.int64(), pa.int64(), pa.int64(), pa.binary()])
    if node is not None:
        yield _rows([(*node, first, bytes(text))], ["conv_id", "depth", "first", "ids"],
                    [pa.int64(), pa.int64(), pa.int64(), pa.binary()])


def _hash_ids(batches):
    names, kinds = ["conv_id", "depth", "ends_sha256"], [pa.int64(), pa.int64(), pa.string()]
    node, digest = None, None
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
            if (conv_id, depth) == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256()
            digest.update(ids)
        yield _rows(done, names, kinds)
    if node is not None:
        yield _rows([(*node, digest.hexdigest())], names, kinds)


def _rows(rows, names, kinds):
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)
