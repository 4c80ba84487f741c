"""Identify the language of texts with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit tells, from hashed
character trigrams, whether a text's language has that bit set; the language whose
codeword costs least under the classifiers' loss-weighted answers wins, so single wrong
bits are corrected. A small distance between the two best codewords flags ambiguity.

That distance grows with a text's length, whatever its language, so it can't tell that a long
text is in none of the languages or in several. The mean over the trigrams can: it is compared
with what the language's own texts reach and with what other languages' texts do.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.llm.common import few_texts
from textgraph.session import small_batches

UNKNOWN = "und"
BUCKETS = 1 << 14
AMBIGUOUS_BELOW = 0.6
LEAST_APART = 2.5  # log odds per trigram; languages learned from little text lie closer together
SURE = 3.0  # standard errors
LETTER = re.compile(r"[^\W\d_]")
# ASCII bytes other than letters count as one blank; all other bytes belong to letters.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
PREDICTIONS = "doc_id bigint, lang_pred string, score double, ambiguous boolean"


def has_letter(text: str | None) -> bool:
    return bool(text) and any(m.group().isalpha() for m in LETTER.finditer(text))


def trigram_buckets(text: str) -> np.ndarray:
    """Hashed buckets of the byte trigrams of ``text``, in lower case with words set apart by one blank."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) + b" ", np.uint8)
    blank = data == 32
    again = np.append(blank[1:] & blank[:-1], False)
    b = data[~again].astype(np.uint32)
    mixed = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA77 + b[2:] * 0xC2B2AE3D).astype(np.uint32)
    return (mixed ^ (mixed >> 15)) & (BUCKETS - 1)


def codewords(languages: int) -> np.ndarray:
    """One row of +1/-1 per language: the exhaustive code for few, a fixed random one for many."""
    if languages <= 7:
        columns = range(1, 1 << max(languages - 1, 0))
        return np.array([[1 if not k or c >> (k - 1) & 1 == 0 else -1 for c in columns]
                         for k in range(languages)], np.float32)
    rng = np.random.default_rng(7)
    bits = 8 * int(np.ceil(np.log2(languages)))
    best = max((rng.choice([-1.0, 1.0], (languages, bits)) for _ in range(50)),
               key=lambda m: -np.max(m @ m.T - 2 * bits * np.eye(languages)))
    return best.astype(np.float32)


@dataclass
class LanguageModel:
    """Learned languages with their codewords, trigram weights per bit and loss weights."""
    languages: list[str]
    codes: np.ndarray    # languages x bits
    weights: np.ndarray  # buckets x bits: log odds that the bit is set
    trust: np.ndarray    # languages x bits: share of each bit in a language's loss
    fit: np.ndarray      # languages x buckets: averages 1 over texts in the language, 0 over those in the nearest other

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, score, ambiguous)``; ``und`` with score 0 without text, letters or languages.

        ``score`` compares the learned languages with each other. ``ambiguous`` texts have a
        low one, or less than about 60 % of them is in the language.
        """
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        buckets = trigram_buckets(text)
        best, score = self._closest(buckets)
        return self.languages[best], score, score < AMBIGUOUS_BELOW or self._misfit(best, buckets)

    def _closest(self, buckets: np.ndarray) -> tuple[int, float]:
        """The language with the nearest codeword, and its share of the odds."""
        if len(self.languages) == 1:
            return 0, 1.0
        # Each character is part of three trigrams, hence the division.
        evidence = self.weights[buckets].sum(axis=0, dtype=np.float64) / 3
        loss = (self.trust * np.logaddexp(0, -self.codes * evidence)).sum(axis=1)
        odds = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        return best, float(odds[best] / odds.sum())

    def _misfit(self, language: int, buckets: np.ndarray) -> bool:
        return bool(self.fit[language][buckets].mean(dtype=np.float64) < AMBIGUOUS_BELOW)

    def is_foreign(self, text: str) -> bool:
        """Whether ``text`` is surely not in its likeliest language, nor mainly.

        The fewer trigrams a text has, the more its mean may stray by chance, and the worse it
        has to fit.
        """
        buckets = trigram_buckets(text)
        fits = self.fit[self._closest(buckets)[0]][buckets].astype(np.float64)
        chance = SURE * max(1.0, fits.std()) / np.sqrt(len(fits) / 3)
        return bool(fits.mean() + chance < AMBIGUOUS_BELOW)


def _fit(share: np.ndarray) -> np.ndarray:
    """``LanguageModel.fit`` from each language's trigram shares; a lone language is compared with even shares."""
    likely = np.log(share)
    reached = likely @ share.T  # by the texts of each column's language
    own = reached.diagonal().copy()
    np.fill_diagonal(reached, -np.inf)
    nearest = reached.max(axis=1) if len(share) > 1 else likely.mean(axis=1)
    apart = np.maximum(own - nearest, LEAST_APART)
    return (1 + (likely - own[:, None]) / apart[:, None]).astype(np.float32)


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``text, lang``; rows without either are passed over.

    Tasks count trigram buckets per language, so what reaches the driver is bounded by
    languages times ``BUCKETS``, however many documents there are.
    """
    def count(batches):
        import pyarrow as pa
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                found = np.bincount(trigram_buckets(text.as_py()), minlength=BUCKETS)
                totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            used = found.nonzero()[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(found[used])],
                ["lang", "bucket", "n"])

    counted = (labelled.select("text", "lang").where("text is not null and lang is not null")
               .mapInArrow(count, "lang string, bucket int, n bigint")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
               .groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).orderBy("lang"))
    with small_batches(labelled.sparkSession):
        rows = counted.collect()
    if not rows:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros((0, 0)), np.zeros((0, BUCKETS)))
    languages = [r["lang"] for r in rows]
    share = np.full((len(rows), BUCKETS), 0.5)
    for k, row in enumerate(rows):
        buckets, n = zip(*row["counts"])
        share[k, list(buckets)] += n
    share /= share.sum(axis=1, keepdims=True)
    codes = codewords(len(rows))
    weights = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    for bit in range(codes.shape[1]):
        on, off = codes[:, bit] > 0, codes[:, bit] < 0
        weights[:, bit] = np.log(share[on].mean(axis=0)) - np.log(share[off].mean(axis=0))
    # A bit counts for a language by how well its classifier separates that language.
    trust = np.maximum(codes * (share @ weights), 1e-3)
    if len(rows) > 1:
        trust /= trust.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codes, weights, trust, _fit(share))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row, from the text alone."""
    def predict(batches):
        import pyarrow as pa
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            lang, score, unsure = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(unsure, pa.bool_())],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(predict, PREDICTIONS)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text may be in some learned language; all columns stay.

    Texts without letters go, and so do those that are surely in another language, in none, or
    in several with no main one. A text of few words stays unless it is plainly foreign. Each
    row is judged by its own text, whatever its length and also where ``doc_id`` repeats.
    """
    at = docs.columns.index("text")

    def fits(text: str | None) -> bool:
        return has_letter(text) and (not model.languages or not model.is_foreign(text))

    def keep(batches):
        import pyarrow as pa
        for batch in few_texts(batches):
            yield batch.filter(pa.array([fits(t.as_py()) for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
