import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from textgraph.llm import simhash

DOCS = "doc_id bigint, text string, component_id string"


def _fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    width = min(4, len(words))
    hashes = [xxh64_intdigest(b" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(codes, radius):
    root = list(range(len(codes)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= radius:
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return [top(i) for i in range(len(codes))]


def _rows():
    rng = random.Random(3)
    rows = [(0, None, "x"), (1, "", "x"), (2, " \n", None), (3, "One", "x"), (4, "one", "x"), (5, "É one two", "x")]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 80, 900]))]
        for _ in range(rng.choice([1, 3, 15])):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "edited"
            rows.append((len(rows), " ".join(copy), "x"))
    return rows


@pytest.mark.parametrize("block", [20_000, 8])  # small blocks: a shard's trees are searched by several tasks
def test_groups_equal_comparing_all_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_CODES", block)
    rows = _rows()
    out = {r.doc_id: r for r in simhash.similar_documents(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    codes = [_fingerprint(text) for _, text, _ in rows]
    assert [out[i].fingerprint for i in range(len(rows))] == [f"{c:016x}" for c in codes]
    assert [out[i].component_id for i in range(len(rows))] == _components(codes, 4)


def test_repeated_ids_missing_ids_and_no_rows(spark):
    rows = [(7, "a b c d e", "x"), (7, "a b c d e", "x"), (7, "quite another text here now", "x"), (None, "a b c d e", "x"), (None, "no id at all here", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    out = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.similar_documents(docs).collect())
    assert out == [(0, 0), (0, 7), (7, 7), (7, 7), (7, 7)]
    assert simhash.similar_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize("count", [10, 10 ** 8, 10 ** 11])
def test_shards_hold_every_close_pair(count):
    """At every corpus size, codes within the radius agree under one of the masks."""
    rng = random.Random(count)
    masks = simhash._masks(count, 4)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        assert any((a ^ b) & m & (2 ** 64 - 1) == 0 for m in masks)


def test_trees_find_what_comparing_finds():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2 ** 63, 40, np.uint64)
    codes = np.unique(np.concatenate([centres ^ np.uint64(1 << int(a) | 1 << int(b)) for a, b in rng.integers(0, 60, (30, 2))]))
    shards = np.sort(rng.integers(0, 5, len(codes)))
    forest = simhash.BkForest(codes, shards)
    _, which = np.unique(shards, return_inverse=True)
    found = {(int(q), int(n)) for qs, ns in forest.search(codes, forest.roots[which], 4) for q, n in zip(qs, ns)}
    near = (np.bitwise_count(codes[:, None] ^ codes[None]) <= 4) & (shards[:, None] == shards[None])
    assert found == set(zip(*map(np.ndarray.tolist, near.nonzero())))
