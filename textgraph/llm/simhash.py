"""Near duplicates by SimHash fingerprints that differ in few bits, found with BK-trees.

Documents with equal fingerprints form one class. Two fingerprints that differ in at most
``radius`` bits agree on all bits of some combination of blocks, so the classes are dealt
into shards by the bits of every such combination. Each shard's fingerprints form a BK-tree:
a child hangs from its parent at their Hamming distance, and a search follows only the edges
whose distance is within the radius of the distance just measured. The trees of all shards
of a task lie in the same flat arrays and are built and searched together.

A shard with too many fingerprints for one task is cut into blocks; each block's tree then
goes to the tasks of all the shard's blocks, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.llm.common import materialize
from textgraph.llm.components import connected_components

WORDS = 4
RADIUS = 4
SHARD_CODES = 500        # finer shards are cut once the average one would hold more
BLOCK_CODES = 20_000     # fingerprints of one tree; larger shards are cut into blocks
TASK_CODES = 250_000     # fingerprints of one task
SEARCH_STEPS = 4_000_000  # tree nodes that the searches run at a time may reach


def fingerprint(text: bytes | None, words: int = WORDS) -> int:
    """SimHash of the word n-grams of a UTF-8 text, repeats included.

    A-Z count as lower case and words end at ASCII white space. A bit is 1 if it is set in
    over half of the n-grams' XXH64 values. With fewer words than ``words`` the whole
    sequence is the only n-gram; without words the fingerprint is 0.
    """
    from xxhash import xxh64_intdigest
    found = text.lower().split() if text else []
    if not found:
        return 0
    width = min(words, len(found))
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(found) - width + 1]
    total = np.zeros(64, np.int64)
    for a in range(0, len(starts), 100_000):  # a long text's bits are counted in parts
        hashes = np.array([xxh64_intdigest(joined[i:j], 42) for i, j in zip(
            starts[a:a + 100_000].tolist(), ends[width - 1:][a:a + 100_000].tolist())], ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, code`` for every row of ``docs``: the fingerprint's 64 bits as a bigint."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            codes = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(codes, np.uint64).view(np.int64))], ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(run, "doc_id bigint, code bigint")


class BkForest:
    """BK-trees of several shards in flat arrays; ``shards`` is sorted, its first code is the root."""

    def __init__(self, codes: np.ndarray, shards: np.ndarray):
        self.codes = codes
        _, self.roots, sizes = np.unique(shards, return_index=True, return_counts=True)
        slots, children = [], []
        waiting = np.delete(np.arange(len(codes)), self.roots)
        parent = np.repeat(self.roots, sizes - 1)
        while len(waiting):  # every pass settles one level: the first code to reach a free edge stays there
            slot = parent * 65 + np.bitwise_count(codes[waiting] ^ codes[parent])
            taken, first, which = np.unique(slot, return_index=True, return_inverse=True)
            slots.append(taken), children.append(waiting[first])
            deeper = np.ones(len(waiting), bool)
            deeper[first] = False
            parent, waiting = waiting[first][which[deeper]], waiting[deeper]
        self.slots = np.concatenate(slots) if slots else np.empty(0, np.int64)
        order = np.argsort(self.slots)
        self.slots = self.slots[order]
        self.children = (np.concatenate(children) if children else self.slots)[order]

    def search(self, codes: np.ndarray, roots: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a position in ``codes`` and a tree node at most ``radius`` bits away, below ``roots``."""
        query, node = np.arange(len(codes)), roots
        while len(node):
            distance = np.bitwise_count(codes[query] ^ self.codes[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.slots, node * 65 + np.maximum(distance - radius, 0))
            number = np.searchsorted(self.slots, node * 65 + np.minimum(distance + radius, 64), "right") - low
            query = np.repeat(query, number)
            node = self.children[np.repeat(low - np.cumsum(number) + number, number) + np.arange(number.sum())]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``root`` holds the smallest member of each position's group."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def link_shards(codes: np.ndarray, shards: np.ndarray, tree: np.ndarray, asks: np.ndarray, radius: int) -> np.ndarray:
    """For each code the smallest position that it is linked with, directly or over others.

    ``tree`` marks the codes that form their shard's tree and ``asks`` those searched in it.
    """
    at = np.flatnonzero(tree)
    forest = BkForest(codes[at], shards[at])
    names, sizes = np.unique(shards[at], return_counts=True)
    asking = np.flatnonzero(asks & np.isin(shards, names))
    which = np.searchsorted(names, shards[asking])
    root = np.arange(len(codes))
    batch = np.cumsum(sizes[which]) // SEARCH_STEPS
    for part in np.split(np.arange(len(asking)), np.flatnonzero(np.diff(batch)) + 1):
        for query, node in forest.search(codes[asking[part]], forest.roots[which[part]], radius):
            _merge(root, asking[part][query], at[node])
    return root


def _masks(count: int, radius: int) -> list[int]:
    """Bit masks such that codes within ``radius`` agree under one of them, as signed numbers.

    The bits fall into ``blocks`` blocks, of which at most ``radius`` can differ. More blocks
    give longer keys and smaller shards, but more copies of each code.
    """
    blocks = radius + 1
    while count / 2 ** (64 * (blocks - radius) / blocks) > SHARD_CODES and blocks < 2 * radius + 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(parts, blocks - radius))]


def _links(codes: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links between distinct ``codes`` that connect all codes within ``radius`` of each other."""
    count = codes.count()
    masks = _masks(count, radius)
    dealt = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])).alias("shard"))
    large = materialize(dealt.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_CODES).cast("int").alias("blocks")).where("blocks > 1"), "simhash-large")
    tasks = max(int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions")), count * len(masks) // TASK_CODES + 1)
    placed = (dealt.join(large, "shard", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("own", F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
              .withColumn("shard", F.xxhash64("shard", "i", "j"))
              .select(F.pmod("shard", F.lit(tasks)).alias("task"), "shard", "code",
                      (F.col("own") == F.col("i")).alias("tree"), (F.col("own") == F.col("j")).alias("asks")))

    def run(table):
        import pyarrow as pa
        code, shard = table.column("code").to_numpy().view(np.uint64), table.column("shard").to_numpy()
        order = np.lexsort((code, shard))
        code = code[order]
        root = link_shards(code, shard[order], table.column("tree").to_numpy()[order], table.column("asks").to_numpy()[order], radius)
        linked = root != np.arange(len(root))
        return pa.table([pa.array(code[linked].view(np.int64)), pa.array(code[root[linked]].view(np.int64))], ["a", "b"])

    return placed.groupBy("task").applyInArrow(run, "a bigint, b bigint")


def similar_documents(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ in at
    most ``radius`` bits. Each row is judged by its own text, also where a ``doc_id`` repeats.
    Null texts and texts without words have fingerprint 0, which links like any other. A row
    without ``doc_id`` links too, and gets a null ``component_id`` only if no row of its
    component has an id. Other columns are ignored.
    """
    coded = materialize(fingerprints(docs, words), "simhash-codes")
    classes = materialize(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    groups = materialize(connected_components(materialize(_links(classes.select("code"), radius), "simhash-links")), "simhash-groups")
    member = classes.join(groups, F.col("code") == F.col("node"), "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(member.join(smallest, "component").select("code", "component_id"), "simhash-components")
    return coded.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
