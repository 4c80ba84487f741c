"""Find benchmark items in documents, tolerating edits.

An item with an error budget of ``k`` edits is split into ``k + 1`` pieces: whatever the
edits, one piece survives unchanged. Every document is searched for all pieces at once,
and around each hit Myers' bit-parallel algorithm measures the item's edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from textgraph.llm.common import few_texts

ERROR_RATE = 0.05
BLOCK_ITEMS = 5000
# ASCII in lower case, everything but letters and digits as a blank; one character stays one character.
PLAIN = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
MATCHES = "doc_id bigint, item_id bigint, start bigint, end bigint, distance int"


def plain(text: str) -> str:
    """``text`` in lower case with ASCII punctuation blanked, at unchanged positions."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lower.encode("utf-8", "surrogatepass").translate(PLAIN).decode("utf-8", "surrogatepass")


def edit_search(pattern: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """``(distance, end)`` of the best match of ``pattern`` in ``text``, the first of equals.

    Myers' bit vectors hold a whole column of the distance table in two integers.
    ``anchored`` matches must begin where ``text`` begins.
    """
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance, best = full, 0, m, (m, 0)
    for j, c in enumerate(text, 1):
        equal = where.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        plus = down | (~(horizontal | up) & full)
        minus = up & horizontal
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1 | anchored) & full, minus << 1 & full
        up = minus | (~(vertical | plus) & full)
        down = plus & vertical
        if distance < best[0]:
            best = distance, j
    return best


class ItemFinder:
    """The pieces of one block of benchmark items, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick
        self.items, self.pieces = [], ahocorasick.Automaton()
        where: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = plain(text).strip()
            if not text:
                continue
            budget = int(error_rate * len(text))
            bounds = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(bounds, bounds[1:]):
                where.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((item_id, text, budget))
        for piece, places in where.items():
            self.pieces.add_word(piece, (len(piece), places))
        if where:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item_id, start, end, distance)`` of the items in ``text``, each separate place once."""
        if not text or not self.items:
            return []
        text = plain(text)
        begins: dict[int, set[int]] = {}
        for last, (length, places) in self.pieces.iter(text):
            for item, at in places:
                begins.setdefault(item, set()).add(last + 1 - length - at)
        found = []
        for item, starts in begins.items():
            item_id, pattern, budget = self.items[item]
            # A piece that the item repeats implies several starts, in any order.
            windows: list[list[int]] = []
            for begin in sorted(starts):
                low, high = max(0, begin - budget), begin + len(pattern) + budget
                if windows and low <= windows[-1][0] + 2 * budget:  # the same place, seen by another piece
                    windows[-1][1] = high
                else:
                    windows.append([low, high])
            own: list[tuple[int, int, int, int]] = []
            for low, high in windows:
                distance, end = edit_search(pattern, text[low:high])
                if distance <= budget:
                    _, back = edit_search(pattern[::-1], text[low:low + end][::-1], anchored=True)
                    place = item_id, low + end - back, low + end, distance
                    if not own or own[-1][2] <= place[1]:
                        own.append(place)
                    elif distance < own[-1][3]:  # the same place again, seen whole
                        own[-1] = place
            found += own
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most ``BLOCK_ITEMS``, one block at a time on the driver."""
    block = []
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == BLOCK_ITEMS:
            yield block
            block = []
    if block:
        yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``doc_id, item_id, start, end, distance`` of every benchmark item found in ``docs``.

    Positions are code points of the text, end exclusive; case and ASCII punctuation don't
    count as edits. Null and empty texts and items match nothing. A document with several
    items, or one item at several places, has a row for each.
    """
    def search(items):
        def run(batches):
            import pyarrow as pa
            finder = ItemFinder(items, error_rate)
            for batch in batches:
                rows = [(d, *m) for d, t in zip(batch.column(0).to_pylist(), batch.column(1)) for m in finder.find(t.as_py())]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.int32()])],
                    ["doc_id", "item_id", "start", "end", "distance"])
        return run

    texts, found = docs.select("doc_id", "text"), None
    for items in _blocks(benchmark):
        part = texts.mapInArrow(search(items), MATCHES)
        found = part if found is None else found.union(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], MATCHES)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; all columns stay."""
    at = docs.columns.index("text")

    def clean(items):
        def run(batches):
            import pyarrow as pa
            finder = ItemFinder(items, error_rate)
            for batch in few_texts(batches):
                yield batch.filter(pa.array([not finder.find(t.as_py()) for t in batch.column(at)], pa.bool_()))
        return run

    for items in _blocks(benchmark):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs
