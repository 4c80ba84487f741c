"""Join documents whose sets of word n-grams are nearly equal, and group them.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold.

1. Equal sets form one class; one document stands for it from here on.
2. A linked document shares all but a known number of its n-grams with another one. Of a
   fixed hash range of the n-grams, those that no other class has are counted; documents
   with too many of them cannot link and drop out before any set is shuffled.
3. The remaining sets are put into one global order, rarest n-grams first. Linked sets
   share an n-gram in their short prefixes, which splits the sets into separate families.
4. Each family's ordered sets form a prefix tree. A set is compared with the whole tree in
   one walk: sets that begin alike share the count of common n-grams, and a subtree is
   left as soon as the n-grams that remain cannot reach the threshold.

No step caps or samples partners: a family too large for one task is cut into blocks, and
every pair of blocks is joined.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.llm.bloom import add_possible
from textgraph.llm.common import few_texts, materialize
from textgraph.llm.components import connected_components
from textgraph.session import small_batches

WORDS = 4
PERCENT = 85
SAMPLED_RANGE = np.uint64(0.3 * 2 ** 64)  # n-grams hashed below this are counted in step 2
SAMPLED_AT_ONCE = 1 << 20                 # n-grams that a task of step 2 holds together
BLOCK_NGRAMS = 2_000_000                  # n-grams of one task in step 4
SEGMENT = 64                              # longest stretch of a tree path between two checks
SUMMARY = ("doc_id bigint, n_shingles bigint, set_id string, sampled int, shared_here int, "
           "single array<bigint>, repeated array<bigint>")


def ngram_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of ``text``.

    A-Z count as lower case and words end at ASCII white space. With fewer words than
    ``words`` the whole sequence is the only n-gram; without words the set is empty.
    """
    from xxhash import xxh3_64_intdigest
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    if not width:
        return hashes
    n, mixed = len(found) - width + 1, np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _lists(arrays):
    import pyarrow as pa
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """One row per document with its set's size and id, and the sampled n-grams to count.

    N-grams that several classes of a stretch of ``SAMPLED_AT_ONCE`` n-grams share are counted
    there and announced once, so a very common n-gram costs a row per stretch and not one per document.
    """
    def run(batches):
        from xxhash import xxh3_128_hexdigest
        rows, held = [], 0
        seen: set[str] = set()
        for batch in few_texts(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = ngram_set(text.as_py(), words)
                name = xxh3_128_hexdigest(grams.tobytes()) if len(grams) else None
                first = name is not None and name not in seen
                seen.add(name)
                sampled = grams[:np.searchsorted(grams, SAMPLED_RANGE) if first else 0].copy()  # lets go of the rest
                rows.append((doc_id, len(grams), name, first, sampled))
                held += len(sampled)
                if held >= SAMPLED_AT_ONCE:
                    yield from summarize(rows)
                    rows, held = [], 0
        if rows:
            yield from summarize(rows)

    def summarize(rows):
        import pyarrow as pa
        ids, sizes, names, firsts, sampled = zip(*rows)
        lengths = np.array([len(s) for s in sampled])
        owner, grams = np.repeat(np.arange(len(ids)), lengths), np.concatenate(sampled)
        _, first_at, back, times = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
        often = times[back] > 1
        announced = np.zeros(len(grams), bool)
        announced[first_at[times > 1]] = True
        here = np.bincount(owner[often], minlength=len(ids))
        cuts = np.cumsum(lengths)[:-1]
        single = [g[~o] for g, o in zip(np.split(grams, cuts), np.split(often, cuts))]
        repeated = [g[a] for g, a in zip(np.split(grams, cuts), np.split(announced, cuts))]
        for a in range(0, len(ids), 2000):
            b = a + 2000
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[a:b], pa.int64()), pa.array(sizes[a:b], pa.int64()), pa.array(names[a:b], pa.string()),
                 pa.array([int(n) if f else None for n, f in zip(lengths[a:b], firsts[a:b])], pa.int32()),
                 pa.array(here[a:b].astype(np.int32)), _lists(single[a:b]), _lists(repeated[a:b])],
                ["doc_id", "n_shingles", "set_id", "sampled", "shared_here", "single", "repeated"])

    return docs.select("doc_id", "text").mapInArrow(run, SUMMARY)


def _linkable(summary: DataFrame, percent: int) -> DataFrame:
    """``rep`` of each class that may link: enough of its sampled n-grams occur elsewhere."""
    owned = summary.select(F.xxhash64("set_id").alias("owner"), F.explode("single").alias("gram"))
    announced = summary.select(F.lit(None).cast("bigint").alias("owner"), F.explode("repeated").alias("gram"))
    grams = owned.union(announced).repartition("gram")
    shared = grams.groupBy("gram").agg(
        F.min("owner").alias("low"), F.max("owner").alias("high"), F.count("*").alias("n"), F.count("owner").alias("named")
    ).where("named < n and n > 1 or low <> high").select("gram")
    elsewhere = grams.join(shared, "gram").where("owner is not null").groupBy("owner").agg(F.count("*").alias("elsewhere"))
    classes = summary.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.max("n_shingles").alias("n"), F.max("sampled").alias("sampled"),
        F.sum("shared_here").alias("here"))
    lacking = F.col("sampled") - F.col("here") - F.coalesce("elsewhere", F.lit(0))
    return (classes.withColumn("owner", F.xxhash64("set_id")).join(elsewhere, "owner", "left")
            .where(lacking <= F.floor(F.col("n") * (100 - percent) / 100)).select("rep"))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists([ngram_set(t.as_py(), words) for t in batch.column(1)])], ["rep", "grams"])

    return docs.select("doc_id", "text").mapInArrow(run, "rep bigint, grams array<bigint>")


def _ordered(sets: DataFrame, percent: int) -> DataFrame:
    """``rep, grams, prefix``: grams rarest first; prefix holds the shared ones that a link must touch."""
    rows = sets.select("rep", F.explode("grams").alias("gram"))
    shared = rows.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    ranked = rows.join(shared, "gram", "left").groupBy("rep").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "gram"))).alias("order"))
    spare = F.floor(F.size("order") * (100 - percent) / 100).cast("int")
    return ranked.select("rep", F.col("order.gram").alias("grams"), F.filter(
        F.slice("order", F.lit(1), spare + 1), lambda o: o["n"] > 1)["gram"].alias("prefix"))


class PrefixTree:
    """The ordered sets of one family as a tree of shared beginnings, in flat arrays."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        cuts = np.cumsum([len(s) for s in sets])
        known, local = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(local.astype(np.uint32), cuts[:-1])
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.tokens = np.concatenate(self.sets)
        self.present = np.zeros(len(known), np.int64)
        self.sizes = np.array([len(s) for s in self.sets])
        starts = np.cumsum(self.sizes) - self.sizes
        alike = [0]  # length of the common beginning with the set before
        for a, b in zip(self.sets, self.sets[1:]):
            n = min(len(a), len(b))
            differ = (a[:n] != b[:n]).nonzero()[0]
            alike.append(int(differ[0]) if len(differ) else n)
        alike = np.array(alike)
        nodes, queue, at = [], [(0, len(sets), 0)], 0
        while at < len(queue):  # breadth first, so that a node's children are neighbours
            low, high, depth = queue[at]
            at += 1
            end = min(depth + SEGMENT, int(self.sizes[low]))
            if high - low > 1:
                end = min(end, int(alike[low + 1:high].min()))
            if depth == 0 and low == 0 and high == len(sets) and at == 1:
                end = 0
            ends_here = low if self.sizes[low] == end and end else -1
            inner = low + (ends_here >= 0)
            child = len(queue)
            if inner < high:
                edges = [inner, *(inner + 1 + (alike[inner + 1:high] <= end).nonzero()[0]).tolist(), high]
                queue += [(a, b, end) for a, b in zip(edges, edges[1:])]
            sizes = self.sizes[low:high]
            nodes.append((starts[low] + depth, end - depth, end, ends_here, child, len(queue) - child, sizes.min(), sizes.max()))
        (self.first, self.length, self.depth, self.ends, self.child, self.children,
         self.smallest, self.largest) = np.array(nodes, np.int64).T

    def linked(self, x: int) -> np.ndarray:
        """Sorted positions, in ``order``, of the sets that link with the set at ``x``."""
        own, size, percent = self.sets[x], self.sizes[x], self.percent
        self.present[own] = 1
        nodes, common, found = np.array([0]), np.array([0]), []
        while len(nodes):
            at = self.ends[nodes]
            done = at >= 0
            other = at[done]
            links = 100 * common[done] >= percent * (size + self.sizes[other] - common[done])
            found.append(other[links & (other != x)])
            # The best that any set below can reach: all its remaining n-grams in common.
            reach = common + self.largest[nodes] - self.depth[nodes]
            alive = (((100 + percent) * reach >= percent * (size + self.largest[nodes]))
                     & (100 * self.largest[nodes] >= percent * size) & (percent * self.smallest[nodes] <= 100 * size))
            nodes, common = nodes[alive], common[alive]
            number = self.children[nodes]
            common = np.repeat(common, number)
            nodes = _ranges(self.child[nodes], number)
            if len(nodes):
                length = self.length[nodes]
                hits = self.present[self.tokens[_ranges(self.first[nodes], length)]]
                ends = np.cumsum(length)
                total = np.concatenate([[0], np.cumsum(hits)])
                common = common + total[ends] - total[ends - length]
        self.present[own] = 0
        return np.sort(np.concatenate(found))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ..`` for ``lengths[i]`` numbers each, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def join_family(reps: list[int], blocks: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int, int]]:
    """Link the sets of one family: rows ``(rep, smallest rep reachable here, links)``.

    If two blocks are given, only pairs across them are linked.
    """
    tree = PrefixTree(sets, percent)
    reps, blocks = np.array(reps)[tree.order], np.array(blocks)[tree.order]
    across = blocks.min() != blocks.max()
    root, links = list(range(len(sets))), [0] * len(sets)

    def top(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for x in range(len(sets)):
        partners = tree.linked(x)
        if across:
            partners = partners[blocks[partners] != blocks[x]]
        links[x] = len(partners)
        for y in partners:
            a, b = top(x), top(int(y))
            if a != b:
                root[b if reps[a] < reps[b] else a] = a if reps[a] < reps[b] else b
    return [(int(reps[x]), int(reps[top(x)]), links[x]) for x in range(len(sets)) if links[x]]


def _links(ordered: DataFrame, percent: int) -> DataFrame:
    """``rep, root, links`` per linked set and task, from the prefix trees of all families."""
    touched = ordered.select("rep", F.explode("prefix").alias("gram"))
    leader = touched.groupBy("gram").agg(F.min("rep").alias("b"))
    family = connected_components(touched.join(leader, "gram").select(F.col("rep").alias("a"), "b"))
    members = ordered.select("rep", "grams").join(family.withColumnRenamed("node", "rep"), "rep")
    weight = members.groupBy("component").agg(
        F.ceil(F.sum(F.size("grams")) / BLOCK_NGRAMS).cast("int").alias("blocks"), F.sum(F.size("grams")).alias("grams"))
    weight = materialize(weight, "ngram-families")
    tasks = int((weight.agg(F.sum("grams")).first()[0] or 0) // BLOCK_NGRAMS) + 1
    spread = max(tasks, int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    own = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("rep"), F.col("blocks"))).otherwise(0).cast("int")
    placed = members.join(weight.select("component", "blocks"), "component").withColumn("block", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.when(F.col("blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(spread))).alias("task"),
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "component", "block", "rep", "grams")

    def run(table):
        import pyarrow as pa
        families: dict[int, list[int]] = {}
        for row, component in enumerate(table.column("component").to_pylist()):
            families.setdefault(component, []).append(row)
        reps, blocks = table.column("rep").to_pylist(), table.column("block").to_pylist()
        grams, found = table.column("grams"), []
        for rows in families.values():
            sets = [grams[r].values.to_numpy().view(np.uint64) for r in rows]
            found += join_family([reps[r] for r in rows], [blocks[r] for r in rows], sets, percent)
        columns = list(zip(*found)) or [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["rep", "root", "links"])

    return placed.groupBy("task", "i", "j").applyInArrow(run, "rep bigint, root bigint, links bigint")


def _without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with rows of equal ``doc_id`` and ``text`` only once; rows without ``doc_id`` stay."""
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
    repeated = materialize(ids.where("n > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once.select(*docs.columns))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links; ``n_links`` counts the
    different sets that the document's own set links with (copies of it don't count). Null
    texts and texts without words have no n-grams and link with nothing. A row repeated with
    the same ``doc_id`` and text gets the same result each time, as if it stood there once.
    """
    with small_batches(docs.sparkSession):
        summary = materialize(_summaries(docs, words), "ngram-summaries")
    reps = materialize(_linkable(summary, percent), "ngram-linkable")
    possible = add_possible(_without_repeats(docs.select("doc_id", "text")), "doc_id", reps, "rep", "_possible").where("_possible")
    with small_batches(docs.sparkSession):
        sets = materialize(_sets(possible.join(reps, F.col("doc_id") == F.col("rep"), "left_semi"), words), "ngram-sets")
    links = materialize(_links(materialize(_ordered(sets, percent), "ngram-ordered"), percent), "ngram-links")
    groups = connected_components(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    partners = links.groupBy("rep").agg(F.sum("links").alias("n_links"))
    classes = materialize(
        summary.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("rep"))
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left").join(partners, "rep", "left")
        .select("set_id", F.coalesce("component", "rep").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")),
        "ngram-classes")
    sized = summary.select("doc_id", "n_shingles", "set_id")
    empty = sized.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("bigint").alias("n_links"))
    return sized.join(classes, "set_id").select("doc_id", "n_shingles", "component_id", "n_links").union(empty)


def keep_one_per_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows without ``doc_id`` stay; of rows repeated with the same ``doc_id`` and text, one does.
    """
    docs = _without_repeats(docs)
    copies = near_duplicate_groups(docs, words, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
