import os
import random
import struct
from collections import defaultdict

from tokenizers import Tokenizer

from textgraph.llm import packing

DOCS = "doc_id bigint, text string, extra string"


def test_word_encoder_equals_the_tokenizer(spark, small_tables):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    texts = [r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()]
    texts += ["", " ", "\n", "don't stop,. it's ..", "a\tb c\x1cd", "İstanbul ΟΔΟΣ, σς.", "½ x² ² ²,", "<|endoftext|> a",
              "été ạ̇ ́x", "a_b 12,5. !!, ,,,", "日本語。テスト", " wide \x85 x", "🙂🙂 ok.", "ŉ ǅ ﬁ"]
    for text in texts:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids), text[:80]


def _best_fit(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
            gaps.append(min(fits) - n)
        else:
            gaps.append(capacity - n)
    return len(gaps)


def test_runs_equal_sequential_best_fit():
    rng = random.Random(3)
    for capacity in (1, 7, 30, 100):
        for _ in range(30):
            lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 80))]
            counts = defaultdict(int)
            for n in lengths:
                counts[n] += 1
            runs = packing.best_fit_runs(counts, capacity)
            used = {first + i // each for _, _, n, first, each, _ in runs for i in range(n)}
            assert len(used) == _best_fit(lengths, capacity)
            assert sum(r[2] for r in runs) == len(lengths)


def test_sequences_are_gapless_and_complete(spark):
    rows = [(i, " ".join(["word"] * (i % 37)), "x") for i in range(300)] + [(900, None, None), (901, "", "y"), (902, "long " * 950, "z")]
    out = packing.pack_documents(spark.createDataFrame(rows, DOCS), capacity=64).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in out:
        assert len(r.ids) == 4 * r.length
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append((r.piece, r.start, r.length))
    assert set(by_doc) == {r[0] for r in rows}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for pieces in by_doc.values():
        assert [p for p, _, _ in sorted(pieces)] == list(range(len(pieces)))
        assert all(n == 64 for _, _, n in sorted(pieces)[:-1])
    assert by_doc[900] == by_doc[901] == [(0, 0, 1)]


def test_empty_table_packs_to_nothing(spark):
    assert packing.pack_digests(spark.createDataFrame([], DOCS)).count() == 0
