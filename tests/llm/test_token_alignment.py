"""Token alignment against a plain version that encodes whole texts and compares every pair of tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from platewise.llm import token_alignment
from platewise.llm.token_alignment import align_ends, align_texts, byte_level_pieces, sentence_pieces

SCHEMA = "doc_id long, text string, row long, a string, best string"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    bytes_a, bytes_b = byte_level_pieces(first), sentence_pieces(second)
    rows, held = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        data = [b"".join(t[i] for i in ids) for t, ids in ((bytes_a, a), (bytes_b, b))]
        if not text or set(data) != {(" " + text).encode()}:
            rows.append((0, 0, [], []))
            continue
        spans = []
        for table, ids in ((bytes_a, a), (bytes_b, b)):
            ends = np.cumsum([len(table[i]) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        links = [(x, y) for s, e, x in spans[0] for s2, e2, y in spans[1] if s < e2 and s2 < e]
        shared = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low < e <= high) for side in spans) for low, high in zip([0, *shared], shared)]
        rows.append((len(a), len(b), groups, links))
        held.update(set(links))
    top = defaultdict(int)
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    return [
        (a, b, len(g), len(links), sum(held[x] == top[x[0]] for x in links), sum(held[x] for x in links),
         hashlib.sha256(";".join(g).encode()).hexdigest() if a else "")
        for a, b, g, links in rows
    ]


def _rows():
    texts = [None, "", " ", "plain words, plain words", "  two  spaces \n and\n\n lines\t.", "<|endoftext|> </s> <0x41>", "a▁b", "naïve ﬁ 漢字 🙂 é", "x y 　 z",
             "it's we'll 12345 3.14", "plain words, plain words", "unbelievable antidisestablishmentarianism " * 3, "\x00 \r\n", "tail "]
    return [(i if i != 3 else None, t, 1, "clash", None) for i, t in enumerate(texts)] + [(5, "again", 1, "", "")] * 2


@pytest.mark.parametrize("common", [400_000, 3])
def test_alignment_equals_a_comparison_of_all_tokens(spark, files, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_LINKS", common)
    rows = _rows()
    got = align_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), *files).collect()
    want = _plain([r[1] for r in rows], files)
    assert Counter(map(tuple, got)) == Counter((r[0], *w) for r, w in zip(rows, want))


def test_short_documents_equal_a_comparison_of_all_tokens(spark, data_root, files):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).where("length(text) < 1500")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r[0]: tuple(r[1:]) for r in align_texts(docs, *files).collect()}
    assert len(texts) > 50 and got == dict(zip(texts, _plain(texts.values(), files)))


def test_every_document_has_a_row(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = token_alignment.align_documents(spark, folder)
    assert found.count() == found.select("doc_id").distinct().count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_an_empty_table_gives_no_rows(spark, files):
    assert align_texts(spark.createDataFrame([], SCHEMA), *files).count() == 0


def test_run_skipping_finds_every_shared_end():
    rng = np.random.default_rng(3)
    for share in (0.02, 0.5, 0.98):
        last = 3000
        cuts = np.arange(1, last)
        both = rng.random(last - 1) < share
        a, b = (np.append(cuts[both | (rng.random(last - 1) < 0.1)], last) for _ in range(2))
        link_a, link_b, closes_a, closes_b = align_ends(a, b)
        assert a[closes_a].tolist() == b[closes_b].tolist() == sorted(set(a) & set(b))
        ends = np.union1d(a, b)
        assert link_a.tolist() == np.searchsorted(a, ends).tolist() and link_b.tolist() == np.searchsorted(b, ends).tolist()
