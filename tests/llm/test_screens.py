"""Language, licence, address, personal data and quality screens on small and odd rows."""

import random
import re
import textwrap
import time
import zlib
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from textgraph.llm import language, licenses, pii, quality, url_filter
from textgraph.llm.license_texts import MIT

DOCS = "doc_id bigint, text string, lang string, score string"


def test_language_of_held_out_documents(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    held = {r.doc_id: r for r in docs.collect() if zlib.crc32(str(r.doc_id).encode()) % 4 == 2}
    model = language.fit_language_model(docs.where(~docs.doc_id.isin(list(held))))
    found = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    right = sum(found[d].lang_pred == r.lang for d, r in held.items())
    assert right >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_of_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", None), (2, "der Hund und die Katze", "de", None), (3, None, "de", None),
            (4, "", "en", None), (5, "12 34 ...", None, None), (6, "日本語", None, None), (7, "der die und", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit_language_model(docs)
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, model).collect()}
    assert (found[3], found[4], found[5], found[7]) == ("und", "und", "und", "de") and found[6] in ("de", "en")
    assert {r.doc_id for r in language.keep_identified(docs, model).collect()} == {1, 2, 6, 7}
    unlearned = language.fit_language_model(docs.where("lang is null"))
    assert {r.lang_pred for r in language.predict_languages(docs, unlearned).collect()} == {"und"}
    assert {r.doc_id for r in language.keep_identified(docs, unlearned).collect()} == {1, 2, 6, 7}
    one = language.fit_language_model(docs.where("lang = 'de'"))
    assert one.predict("hello") == ("de", 1.0, False)


def test_texts_in_no_or_several_learned_languages(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet").where("n_chars >= 400")
    model = language.fit_language_model(docs.where("lang <> 'fr'"))
    rows = {lang: [r.text for r in docs.where(docs.lang == lang).orderBy("doc_id").collect()] for lang in ("de", "en", "fr")}
    rng = random.Random(3)
    # Made up for the test: random letters, and texts spliced from two languages.
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=4000)) for _ in range(20)]
    plain = {lang: [re.sub(r"[\W\d_]+", " ", t) for t in texts] for lang, texts in rows.items()}
    mixed = [a[:n] + " " + b[:n] for a, b in zip(plain["de"], plain["en"]) for n in [min(len(a), len(b))]]
    ambiguous = lambda texts: sum(model.predict(t)[2] for t in texts) / len(texts)
    assert ambiguous(rows["fr"]) >= 0.98 and ambiguous(noise) == 1 and ambiguous(mixed) >= 0.95
    assert ambiguous(rows["de"]) <= 0.01 and ambiguous(rows["en"]) <= 0.01
    one = language.fit_language_model(docs.where("lang = 'en'"))
    assert one.predict(rows["en"][0])[2] is False and one.predict(rows["fr"][0])[2] and one.predict(noise[0])[2]
    kept = language.keep_identified(docs, model).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in kept}.get("fr", 0) <= 0.02 * len(rows["fr"])


def test_short_texts_are_judged_by_their_evidence(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    model = language.fit_language_model(docs)
    foreign = "Привет, это обычное предложение о погоде: завтра будет дождь."
    assert model.is_foreign(foreign) and model.is_foreign(foreign[:20]) and not model.is_foreign(foreign[:2])
    texts = [r.text for r in docs.where("n_chars < 300 and lang is not null").collect() if language.has_letter(r.text)]
    assert len(texts) > 20 and not any(map(model.is_foreign, texts))


def test_codewords_differ():
    for n in (1, 2, 3, 6, 7, 8, 40):
        assert len({tuple(row) for row in language.codewords(n)}) == n


def test_licenses_survive_respelling(spark):
    changed = "MIT Licence\n\nCopyright (c) 2020 Somebody\n\n" + re.sub(r"\s+", " ", MIT).upper().replace("SUBLICENSE", "sub-licence")
    rows = [(1, changed, None, None), (2, MIT + " And more.", None, None), (3, None, None, None), (4, "", None, None),
            (5, "Text.\nReleased under the MIT licence\n© 2021 X\nLICENSED UNDER CC BY 4.0\n", None, None)]
    out = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(spark.createDataFrame(rows, DOCS), licenses.license_digests(spark)).collect()}
    assert out == {1: ("MIT", ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, []), 5: (None, ["CC-BY-4.0", "MIT"])}


def test_long_licenses_are_known_whole(spark):
    names = ["Apache-2.0", "CC0-1.0", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only",
             "MPL-1.1", "MPL-2.0"]
    folder = Path(licenses.__file__).parent / "license_files"
    texts = {n: (folder / f"{n}.txt").read_text() for n in names}
    assert "Grant of Copyright License" in texts["Apache-2.0"] and "GNU LESSER GENERAL PUBLIC LICENSE" in texts["LGPL-3.0-only"]
    # Each as it is, with its paragraphs wrapped anew, and with a sentence less.
    wrapped = lambda t: "\n\n".join(p if re.search(r"(?m)^\W*Copyright (\(|\[)", p) else textwrap.fill(p, 60) for p in t.split("\n\n"))
    rows = [(i, t, n, None) for i, (n, t) in enumerate(texts.items())]
    rows += [(100 + i, wrapped(t), n, None) for i, (n, t) in enumerate(texts.items())]
    rows += [(200 + i, t[:3000] + t[3100:], None, None) for i, t in enumerate(texts.values())]
    rows.append((300, texts["Apache-2.0"].split("APPENDIX")[0].replace("http:", "https:"), "Apache-2.0", None))
    out = {r.doc_id: r.license for r in licenses.scan_licenses(spark.createDataFrame(rows, DOCS), licenses.license_digests(spark)).collect()}
    assert out == {r[0]: r[2] for r in rows}


def test_url_rules_and_list(spark):
    urls = ["http://A.Example.ORG/es/1", "http://example.org/en/12?x", "https://sub.x.org/", "http://x.org", "http://b.com/de/",
            "http://www.bad.net/page/?utm_source=q#top", "https://bad.net/page", "http://bad.net/page?id=1", None, "no address", "http://", "http://good.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
    blocked = spark.createDataFrame([("https://m.bad.net/page/",), (None,), ("nothing",)], "url string")
    out = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules, blocked).collect()}
    assert len(out) == len(urls)
    assert out[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert [out[i][2] for i in range(1, 5)] == ["example.org/en/1", "org/", None, "com/de/"]
    assert [out[i][3] for i in range(5, 12)] == ["block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert out[8][:2] == out[9][:2] == ("", "")
    nothing = url_filter.judge_urls(pages, [], blocked.where("false")).collect()
    assert {r.verdict for r in nothing} == {"allow"} and len(nothing) == len(urls)


def test_pattern_spans():
    # Invented addresses and numbers.
    text = "a.b@c.example, 1.2.3.4 300.1.1.1 1.2.3.4.5 x 4111 1111 1111 1111; 4111111111111112 +1 (234) 555-0100 +12"
    found = [(k, text[a:b]) for k, a, b in pii.pattern_spans(text)]
    assert found == [("email", "a.b@c.example"), ("ip", "1.2.3.4"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (234) 555-0100")]


def test_span_model_on_new_sentences(spark):
    model = pii.span_model()
    examples = list(pii._examples(200, seed=5))
    assert sum(model.spans(text) == spans for text, spans in examples) >= 190
    rows = [(1, "write to ann (at) example (dot) com now", None, None), (2, None, None, None), (3, "", None, None), (4, "plain words, 3 of them.", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    out = {r.doc_id: r for r in pii.summarize_personal_data(pii.find_personal_data(docs)).collect()}
    assert out[1].spans.startswith("email:") and out[1].n_email == 0
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # the digest of nothing
    assert all(r.base_sha256 == empty for r in out.values()) and out[2].spans == out[3].spans == out[4].spans == ""


def test_personal_data_of_repeated_and_nameless_rows(spark):
    # Invented addresses.
    rows = [(1, "a@b.example", None, None), (1, "a@b.example", None, None), (1, "1.2.3.4", None, None), (None, "c@d.example", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    out = sorted((r.doc_id or 0, r.n_email, r.n_ip, r.spans) for r in pii.summarize_personal_data(pii.find_personal_data(docs)).collect())
    assert out == [(0, 1, 0, "email:0:11"), (1, 0, 1, "ip:0:7"), (1, 1, 0, "email:0:11"), (1, 1, 0, "email:0:11")]
    assert pii.summarize_personal_data(pii.find_personal_data(docs.limit(0))).collect() == []


def test_pattern_spans_equal_the_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(9)
    for _ in range(20_000):
        text = "".join(rng.choices("a1_.@@+- (3", k=rng.randint(1, 40)))
        assert pii.pattern_spans(text) == [(kind, *m.span()) for kind, p in plain.items() for m in re.finditer(p, text) if pii._passes(kind, m.group())]


def test_very_long_words_take_linear_time():
    model = pii.span_model()
    for text in ("7" * 2 ** 20, "a" * 2 ** 20 + " @ b@c.example", "a@" * 2 ** 19, "1." * 2 ** 19):
        start = time.process_time()
        pii.personal_spans(text, model)
        assert time.process_time() - start < 2
    assert pii.personal_spans("a" * 2 ** 20 + " b@c.example", model) == [("email", 2 ** 20 + 1, 2 ** 20 + 12, True)]


def test_quality_sample_is_right_at_any_size(spark, monkeypatch):
    """The share of rows sampled follows the corpus size, also when it is far below a millionth."""
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("some words here").alias("text"))
    taken = []
    monkeypatch.setattr(quality, "_fit_linear", lambda x, y: taken.append(len(x)) or (np.zeros(x.shape[1]), 0.0))
    for wanted in (2, 20_000, 10 ** 6):
        quality.fit_quality_model(docs, wanted)
    assert len(taken) >= 2 and 19_000 < taken[-2] < 21_000 and taken[-1] == 200_000


def test_quality_agrees_with_labels(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.1/documents.parquet")
    scores = quality.score_quality(docs, quality.fit_quality_model(docs))
    rows = scores.join(spark.read.parquet(f"{tables_root}/sf0.1/labels.parquet"), "doc_id").select("keep", "quality").collect()
    good, bad = [r.keep for r in rows if r.quality], [r.keep for r in rows if not r.quality]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, " ", None, None), (3, "x", None, None), (4, "x", None, None)], DOCS)
    out = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality_model(docs)).collect()}
    assert out[1].score == out[2].score == 0 and out[3].score == out[4].score
    assert quality.score_quality(docs.where("false"), quality.fit_quality_model(docs.where("false"))).count() == 0
