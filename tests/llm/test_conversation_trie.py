"""The prefix trie against one built from the rebuilt conversations themselves. All turns are made up for the test."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook.llm import conversation_trie
from loanbook.llm.running import running_totals

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    """Rows per node of the trie of conversations rebuilt on the first turns of their group of twenty."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    for c, turns in own.items():
        head = zlib.crc32(str(c).encode()) % 4
        rebuilt = own.get(c - c % 20, [])[:head] + turns[head:]
        for depth in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:depth])].append((c, depth == len(rebuilt)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[n] for n in below)
    first = {node: min(own)[0] for node, own in members.items()}
    return sorted((first[n], len(n), first[n[:-1]] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(str(c) for c, ends in sorted(members[n]) if ends).encode()).hexdigest())
                  for n in members)


def trie(spark, rows):
    turns = spark.createDataFrame([(*r, 1) for r in rows], TURNS + ", depth int")
    conv_id = F.col("conv_id")
    nodes, ends = conversation_trie.build_trie(turns, conv_id - conv_id % 20, F.crc32(conv_id.cast("string").cast("binary")) % 4, 3)
    nobody = hashlib.sha256(b"").hexdigest()
    found = nodes.join(conversation_trie.digest_members(ends), ["conv_id", "depth"], "left").fillna({"ends_sha256": nobody})
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


@pytest.mark.parametrize("piece, digest_bytes", [(4096, 1 << 16), (3, 4)])
def test_nodes_equal_those_of_rebuilt_conversations(spark, monkeypatch, piece, digest_bytes):
    monkeypatch.setattr(conversation_trie, "PIECE", piece)
    monkeypatch.setattr(conversation_trie, "DIGEST_BYTES", digest_bytes)
    pick, rows = random.Random(2), []
    for conv in [*range(45), *range(70, 90), 1007]:  # 60 and 1000, the bases of some, are absent
        for turn in range(pick.choice([1, 2, 3, 5, 9])):
            rows.append((conv, turn, pick.choice(["user", "assistant"]), pick.choice(["a", "b c", ""]) if turn else "hello there"))
    rows += [(200, t, "user", "same") for t in range(150)] + [(c, t, "user", "same") for c in range(201, 216) for t in range(7)]
    rows += [(5, None, None, None), (6, None, "user", "first"), (7, 99, "user", None), (7, 100, "us", "er"), (7, 101, "user", "")]
    rows += [(8, 50, "user", "copy"), (8, 50, "user", "copy"), (9, 60, "user", "long " * 30_000)]
    pick.shuffle(rows)
    assert sorted(map(tuple, trie(spark, rows).collect()), key=str) == sorted(brute_force(rows), key=str)


def test_no_turns_give_no_nodes(spark):
    assert trie(spark, []).isEmpty()


def test_running_totals_do_not_depend_on_the_pieces(spark):
    rows = spark.range(50).select((F.col("id") % 2).alias("g"), "id", (F.col("id") * 3 % 7).alias("v"))
    expected = {i: sum(j * 3 % 7 for j in range(i % 2, i + 1, 2)) for i in range(50)}
    for size in (1, 8, 100):
        found = running_totals(rows.withColumn("piece", F.expr(f"id div {size}")), "g", "piece", ["id"], {"sum": F.col("v")})
        assert {r.id: r.sum for r in found.collect()} == expected


def test_moduli_are_primes():
    for prime in conversation_trie.MODULI:
        assert prime < 1 << 31 and all(prime % n for n in range(2, 46342))
