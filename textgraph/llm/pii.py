"""Find personal data in texts: exact patterns, and a model for what patterns miss.

Patterns find e-mail and IP addresses, card and phone numbers. A semi-Markov conditional
random field then looks at the surroundings of digits and address signs: it scores whole
candidate spans of a few words by their shape, checks and neighbouring word, and dynamic
programming picks the boundaries and kinds that are likeliest together. Its spans are added
where they don't touch a pattern's.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = ("email", "ip", "card", "phone")
KINDS = ("none", *BASE, "secret")
LONGEST = 6  # words in a span
# An e-mail address is a run of these characters, then a match of its pattern.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# A word without the punctuation around it; a plus sign or bracket may open a number.
WORD = re.compile(r"(?:[+(\[]+(?=\w))?\w(?:[^\s]*\w)?[)\]]*")
SIGN = re.compile(r"[0-9]|@|\b(?:at|dot)[)\]]")
AROUND = 60  # characters on each side of a sign that the model reads
LONG_WORD = re.compile(r"\S{200,}")  # to the model these are never personal data
SPANS = "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"


def luhn(digits: str) -> bool:
    """The check sum that card numbers satisfy."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _passes(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    if kind == "email":
        return True
    digits = re.sub("[^0-9]", "", found)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _email_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Addresses, found from each ``@`` to both sides, so that long runs are read once."""
    end = 0  # neither a mailbox nor what precedes it reaches back over this place
    for sign in re.finditer("@", text):
        start = end + len(text[end:sign.start()].rstrip(MAILBOX))
        host = PATTERNS["email"].match(text, sign.start()) if start < sign.start() else None
        end = host.end() if host else sign.end()
        if host:
            yield "email", start, end


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by kind and start: leftmost matches that pass their kind's check."""
    found = list(_email_spans(text))
    if re.search("[0-9]", text):
        for kind in ("ip", "card", "phone"):
            found += [(kind, *m.span()) for m in PATTERNS[kind].finditer(text) if _passes(kind, m.group())]
    return found


# The span model --------------------------------------------------------------------------

def _span_features(text: str, words: list[tuple[int, int]], i: int, j: int) -> list[str]:
    """What the model sees of the words ``i`` to ``j - 1`` taken as one span."""
    span = text[words[i][0]:words[j - 1][1]]
    digits = re.sub("[^0-9]", "", span)
    before = text[words[i - 1][0]:words[i - 1][1]].lower() if i else ""
    shape = re.sub("a+", "a", re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "9", span)))
    long_hex = len(span) >= 24 and bool(re.fullmatch("[0-9a-fA-F]+", span))
    return [f"words={j - i}", f"digits={min(len(digits), 20)}", f"before={before}",
            "shape=" + re.sub("9+", "9", shape), f"at={'@' in span or 'at' in re.split(r'[^a-z]+', span.lower())}",
            f"dot={'dot' in re.split(r'[^a-z]+', span.lower())}", f"hex={long_hex}",
            f"luhn={len(digits) >= 13 and luhn(digits)}", f"letters={'a' in shape}",
            f"ip={bool(re.fullmatch(r'[0-9]{1,3}([. ]+[0-9]{1,3}){3}', span))}"]


def _examples(number: int, seed: int = 11) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Made-up sentences with marked spans, in the forms that patterns catch and others."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("aeinrstlou", k=rng.randint(2, 8)))

    def card() -> str:
        head = digits(15)
        number = next(head + d for d in "0123456789" if luhn(head + d))
        return rng.choice(["", " ", "-"]).join(number[i:i + 4] for i in range(0, 16, 4))

    make = {
        "email": lambda: rng.choice([f"{word()}.{digits(2)}@{word()}.com", f"{word()} (at) {word()} (dot) com", f"{word()} [at] {word()} [dot] org"]),
        "ip": lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: rng.choice([f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(6)}"]),
        "secret": lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40]))),
        "none": lambda: rng.choice([digits(1), digits(4), f"{digits(1)}.{digits(1)}", f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(3)},{digits(3)}", f"{word()}{digits(2)}", digits(7)]),
    }
    for _ in range(number):
        text, spans = " ".join(word() for _ in range(rng.randint(0, 4))), []
        for kind in rng.choices(list(make), k=rng.randint(1, 2)):
            text += " " * bool(text) + ("token = " if kind == "secret" and rng.random() < 0.5 else "")
            piece = make[kind]()
            if kind != "none":
                spans.append((kind, len(text), len(text) + len(piece)))
            text += piece + " " + " ".join(word() for _ in range(rng.randint(1, 4)))
        yield text, spans


class SpanModel:
    """A semi-Markov conditional random field over the words of a short text."""

    def __init__(self, examples: int = 240, rounds: int = 12):
        self.index: dict[str, int] = {}
        data = []
        for text, spans in _examples(examples):
            words = [m.span() for m in WORD.finditer(text)]
            features = self._describe(text, words, learn=True)
            starts, ends = {a: i for i, (a, _) in enumerate(words)}, {b: i + 1 for i, (_, b) in enumerate(words)}
            gold, at = [], 0
            for kind, a, b in spans:
                i, j = starts[a], ends[b]
                gold += [(k, k + 1, 0) for k in range(at, i)] + [(i, j, KINDS.index(kind))]
                at = j
            data.append((features, gold + [(k, k + 1, 0) for k in range(at, len(words))], len(words)))
        self.weights = np.zeros((len(self.index) + 1, len(KINDS)))
        self.follow = np.zeros((len(KINDS), len(KINDS)))
        for step in range(rounds):
            for features, gold, n in data:
                self._learn(features, gold, n, 0.3 / (1 + step / 4))

    def _describe(self, text, words, learn=False) -> dict[tuple[int, int], list[int]]:
        unknown = len(self.index) if not learn else -1
        number = (lambda f: self.index.setdefault(f, len(self.index))) if learn else (lambda f: self.index.get(f, unknown))
        return {(i, j): [number(f) for f in _span_features(text, words, i, j)]
                for i in range(len(words)) for j in range(i + 1, min(len(words), i + LONGEST) + 1)}

    def _scores(self, features) -> dict[tuple[int, int], np.ndarray]:
        found = {}
        for (i, j), own in features.items():
            score = self.weights[own].sum(axis=0)
            if j > i + 1:
                score[0] = -np.inf  # words outside of spans stand alone
            found[i, j] = score
        return found

    def _learn(self, features, gold, n, rate) -> None:
        """One gradient step on the log-likelihood, from forward and backward sums."""
        scores = self._scores(features)
        ahead, back = np.full((n + 1, len(KINDS)), -np.inf), np.zeros((n + 1, len(KINDS)))
        ahead[0, 0] = 0
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([
                np.logaddexp.reduce(ahead[i][:, None] + self.follow, axis=0) + scores[i, j] for i in range(max(0, j - LONGEST), j)])
        for i in range(n - 1, -1, -1):
            back[i] = np.logaddexp.reduce([
                np.logaddexp.reduce(self.follow + scores[i, j] + back[j], axis=1) for j in range(i + 1, min(n, i + LONGEST) + 1)])
        total = np.logaddexp.reduce(ahead[n])
        follow = np.zeros_like(self.follow)
        for (i, j), own in features.items():
            both = np.exp(ahead[i][:, None] + self.follow + scores[i, j] + back[j] - total)
            follow -= both
            np.subtract.at(self.weights, own, rate * both.sum(axis=0))
        before = 0
        for i, j, kind in gold:
            np.add.at(self.weights, (features[i, j], kind), rate)
            follow[before, kind] += 1
            before = kind
        self.follow += rate * follow

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """The likeliest division of ``text`` into spans, without the plain words."""
        words = [m.span() for m in WORD.finditer(text)]
        if not words:
            return []
        scores = self._scores(self._describe(text, words))
        best, way = np.full((len(words) + 1, len(KINDS)), -np.inf), {}
        best[0, 0] = 0
        for j in range(1, len(words) + 1):
            for i in range(max(0, j - LONGEST), j):
                come = best[i][:, None] + self.follow
                score = come.max(axis=0) + scores[i, j]
                for kind in (score > best[j]).nonzero()[0]:
                    best[j, kind], way[j, kind] = score[kind], (i, int(come[:, kind].argmax()))
        j, kind, found = len(words), int(best[-1].argmax()), []
        while j:
            i, before = way[j, kind]
            if kind:
                found.append((KINDS[kind], words[i][0], words[j - 1][1]))
            j, kind = i, before
        return found[::-1]


@lru_cache(maxsize=1)
def span_model() -> SpanModel:
    """The trained model; training takes seconds and always gives the same weights."""
    return SpanModel()


def model_spans(text: str, model: SpanModel) -> list[tuple[str, int, int]]:
    """The model's spans around every sign of personal data in ``text``.

    It reads the words around each sign in windows that start and end between words.
    """
    text = LONG_WORD.sub(lambda m: " " * len(m.group()), text)
    windows: list[list[int]] = []
    for sign in SIGN.finditer(text):
        low, high = max(0, sign.start() - AROUND), min(len(text), sign.end() + AROUND)
        if windows and low <= windows[-1][1] and high - windows[-1][0] <= 20 * AROUND:
            windows[-1][1] = high
        else:
            windows.append([low, high])
    found = set()
    for low, high in windows:
        while low and not text[low - 1].isspace():
            low -= 1  # whole words only
        while high < len(text) and not text[high].isspace():
            high += 1
        found.update((kind, low + a, low + b) for kind, a, b in model.spans(text[low:high]))
    return sorted(found, key=lambda s: s[1:])


def personal_spans(text: str | None, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, by pattern)`` of all personal data in ``text``, by kind, then start."""
    if not text:
        return []
    base = pattern_spans(text)
    taken, found = sorted(s[1:] for s in base), [(*s, True) for s in base]
    last = 0
    for kind, a, b in model_spans(text, model):
        while taken and taken[0][1] <= a:
            taken.pop(0)
        if a >= last and not (taken and taken[0][0] < b):
            found.append((kind, a, b, False))
            last = b
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``; each span has ``kind, start, end, base``.

    Positions are code points, end exclusive; ``base`` marks spans found by a pattern. Spans
    are ordered by kind, then start. Null and empty texts have none. Each row is judged by
    itself, also where ``doc_id`` repeats or is null. Other columns are ignored.
    """
    model = span_model()

    def run(batches):
        import pyarrow as pa
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "base"), s)) for s in personal_spans(t.as_py(), model)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SPANS)


def summarize_personal_data(found: DataFrame) -> DataFrame:
    """Per row of ``find_personal_data``, counts and digest of the pattern spans, and all spans as text.

    Spans are written ``kind:start:end``, joined by commas.
    """
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
