"""Operators on small tables made up for the tests, against plain Python versions of the same results."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platewise.llm import id_shards, language_id, language_model, mixing, near_duplicates, neighbours, packing, quality_rules, sharding, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash long, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = [f"w{k}" for k in range(60)]


def _texts():
    near = BASE[:58] + ["other", "end"]
    rows = [" ".join(BASE), " ".join(BASE), " ".join(near), None, "", "  \n", "one two", "One TWO", "#$ | " * 40, "x" * 5000, "é ü\n" * 30]
    return rows + [" ".join(f"{t}{k}" for k in range(70)) for t in "abcdefghij"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b"][i % 3], None, 7, "clash") for i, t in enumerate(_texts())]
    rows += [(None, "no id here", "en", "a", 1, 1, ""), rows[0], rows[0]]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _shingles(text, size=4):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1 if words else 0))}


def test_similar_documents_share_a_component(docs, empty):
    got = {(r.doc_id, r.n_shingles): r.component_id for r in near_duplicates.join_similar(docs).collect()}
    rows = [(r.doc_id, _shingles(r.text)) for r in docs.collect()]
    for doc_id, own in rows:
        linked = [i for i, s in rows if i is not None and own and 100 * len(own & s) >= 85 * len(own | s)]
        assert got[doc_id, len(own)] == min(linked, default=doc_id)
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (1, 2)").count() == 0
    assert near_duplicates.join_similar(empty).count() == 0


def test_a_copy_without_id_leaves_the_others_linked(spark):
    rows = [(None, " ".join(BASE)), (7, " ".join(BASE)), (5, " ".join(BASE)), (None, "no copy of this")]
    found = near_duplicates.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter([(None, 5), (7, 5), (5, 5), (None, None)])


def test_one_row_of_each_group_stays(spark):
    rows = [(1, " ".join(BASE)), (2, " ".join(BASE)), (None, " ".join(BASE)), (3, "alone"), (4, ""), (None, "no id"), (1, "another text")]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], *rows[3:]])


def test_extra_columns_of_any_name_stay(spark):
    names = ["node", "root", "block", "blocks", "of_doc", "of_hash", "row", "doc", "hash", "first_hash", "stays", "copies"]
    rows = [(i, " ".join(BASE), *names) for i in (3, 2, 2)] + [(4, "alone", *names)]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, ["doc_id", "text", *names])).collect()
    assert sorted(map(tuple, kept)) == [(2, " ".join(BASE), *names), (4, "alone", *names)]


def test_long_lists_and_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(w if rng.random() > 0.02 else f"n{i}" for w in BASE)) for i in range(40)]
    got = {r.doc_id: r.component_id for r in near_duplicates.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets, root = [_shingles(t) for _, t in rows], list(range(40))
    for i in range(40):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert got == dict(enumerate(root)) and len(set(root)) > 1


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    data = rng.standard_normal((400, 8)).astype(np.float32)
    data[5] = data[7] = data[100]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(data)] + [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, [1.0], 0), (None, [1.0] * 8, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = neighbours.search(table, F.col("vec_id") % 100 == 0).collect()
    for q in (0, 100, 200, 300):
        score = np.sqrt(((data.astype(float) - data[q].astype(float)) ** 2).sum(1))
        score[q] = np.inf
        want = np.lexsort((np.arange(400), score))[:10].tolist()
        got = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(set(got) & set(want)) >= 9
    assert [r.vec_id for r in found if r.query_id == 100 and r["rank"] <= 2] == [5, 7]
    assert neighbours.search(table.limit(0), F.lit(True)).count() == 0


def test_lone_vectors_find_as_many_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 4)
    data = np.random.default_rng(1).standard_normal((400, 8))
    data[::10] *= 50  # far from all others
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    found = Counter(r.query_id for r in neighbours.search(table, F.col("vec_id") % 5 == 0).collect())
    assert found == {i: 10 for i in range(0, 400, 5)}


@pytest.mark.parametrize("kind", ["spread", "clustered", "few directions"])
def test_neighbours_across_many_lists(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 50)
    rng = np.random.default_rng(4)
    data = rng.standard_normal((6000, 32))
    if kind == "clustered":
        data = 0.3 * data + rng.standard_normal((60, 32))[rng.integers(0, 60, 6000)]
    elif kind == "few directions":
        data[:, 8:] *= 0.1
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(6000), "embedding": data.tolist()}))
    found = neighbours.search(table, F.col("vec_id") % 50 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = 0
    for q in range(0, 6000, 50):
        hits += len(found[q] & set(np.argsort(((data - data[q]) ** 2).sum(1), kind="stable")[1:11].tolist()))
    assert hits >= 0.95 * 1200


def test_repeated_ids_take_no_neighbour_away(spark):
    data = np.random.default_rng(2).standard_normal((200, 8)).astype(np.float32)
    data[1] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    table = spark.createDataFrame(rows * 2 + rows[1:2] * 12, "vec_id long, embedding array<float>")
    found = neighbours.search(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == np.argsort(((data - data[0]) ** 2).sum(1), kind="stable")[1:11].tolist()


def test_packed_pieces_cover_every_document_once(docs, empty, tokenizer):
    rows = packing.pack_texts(docs, tokenizer).collect()
    sequences, seen = {}, Counter()
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        seen[r.doc_id] += r.length
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    tokens = {r.doc_id: r.doc_tokens for r in rows}
    assert all(seen[k] == tokens[k] * (3 if k == 0 else 1) for k in tokens) and len(tokens) == 22
    assert packing.pack_texts(empty, tokenizer).count() == 0


def test_packing_keeps_examples_whole_under_all_limits(spark):
    rng = np.random.default_rng(2)
    rows = [(i, int(n), int(n * rng.random())) for i, n in enumerate(rng.integers(1, 90, 300))] + [(300, None, None), (301, 250, 10)]
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=60)
    found = packing.pack_examples(spark.createDataFrame(rows, "example_id long, n_tokens long, n_loss long"), limits).toPandas()
    size, loss = {i: n or 0 for i, n, _ in rows}, {i: k or 0 for i, _, k in rows}
    end = found.start + found.length
    found["loss"] = [max(0, e - max(s, size[i] - loss[i])) for i, s, e in zip(found.example_id, found.start, end)]
    per = found.groupby("sequence_id").agg(tokens=("length", "sum"), segments=("length", "size"), loss=("loss", "sum"))
    assert (per.tokens <= 100).all() and (per.segments <= 4).all() and (per.loss <= 60).all()
    assert found.groupby("example_id").length.sum().to_dict() == {i: n for i, n in size.items() if n}
    assert (found[found.example_id.map(size) <= 60].groupby("example_id").size() == 1).all()


def test_id_shards_round_trip(spark, docs, empty, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    folder = f"file://{tmp_path}/shards"
    rows = id_shards.read_shards(id_shards.write_shards(docs, folder, tokenizer), folder).orderBy("start").collect()
    own = Tokenizer.from_file(tokenizer)
    crc = lambda t: zlib.crc32(np.array(own.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
    assert Counter((r.doc_id, r.ids_crc32) for r in rows) == Counter((r.doc_id, crc(r.text)) for r in docs.collect())
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda x: (x is not None, x))
    assert id_shards.read_shards(id_shards.write_shards(empty, folder, tokenizer), folder).count() == 0


def test_perfect_hash_is_minimal_and_rejects_strangers():
    keys = np.random.default_rng(0).choice(10**9, 20_000, replace=False)
    table = id_shards.PerfectHash.build(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    prints = np.zeros(len(keys), np.uint32)
    prints[table.slots(keys)] = id_shards.fingerprint(keys)
    strangers = np.arange(10**9, 10**9 + 20_000)
    slots = table.slots(strangers)
    assert ((slots >= 0) & (prints[slots] == id_shards.fingerprint(strangers))).sum() <= 1


def test_mix_meets_targets_and_repeats_itself(spark, empty):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(n), s, "kept") for i, (n, s) in enumerate(zip(rng.integers(0, 60, 900), rng.choice(["a", "b", "Z", None], 900, p=[0.7, 0.1, 0.1, 0.1])))]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    shares = {s.source: s for s in mixing.plan_mix(table.select(*mixing.sized_columns()))}
    assert list(shares) == ["Z", "a", "b", None]  # by code point, null last
    assert sum(s.target for s in shares.values()) == pytest.approx(sum(s.size for s in shares.values()))
    mixed = mixing.mix(table)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert all(abs(taken[k] - s.target) <= 60 for k, s in shares.items())
    count = lambda df: Counter(r.doc_id for r in df.collect())
    assert count(mixed) == count(mixing.mix(table.repartition(5))) and max(count(mixed).values()) <= 3
    assert mixed.columns == table.columns and mixing.mix(empty).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, empty):
    rows = [(i, f"text {i // 3 if i < 300 else i}") for i in range(1000)] + [(None, None), (5, "text 1")]
    found = sharding.assign(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    counts = found.groupby("shard").slot.agg(["size", "nunique", "max"])
    assert len(counts) == 16 and counts["size"].max() - counts["size"].min() <= 1
    assert (counts["nunique"] == counts["size"]).all() and (counts["max"] == counts["size"] - 1).all()
    assert (found.groupby("crc").shard.nunique() == 1).mean() > 0.99
    assert sharding.assign(empty).count() == 0


def test_a_text_above_a_shards_size_leaves_room_for_others(spark):
    rows = [(i, "everywhere" if i % 3 == 0 else f"text {i // 6} {i % 3}") for i in range(12_000)]
    found = sharding.assign(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    sizes = found.groupby("shard").size()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 1
    common = found.crc == zlib.crc32(b"everywhere")
    assert found[common].shard.value_counts()[:6].sum() > 0.97 * common.sum()
    assert (found[~common].groupby("crc").shard.nunique() == 1).mean() > 0.97


def test_quality_measures(spark, docs, empty):
    text = "a b c a b c\n\nx | y\nx | y\nÀ #1"
    m = spark.createDataFrame([(text,), (None,)], "text string").select(quality_rules.measure("text").alias("m")).select("m.*").collect()
    assert m[0][:5] == (14, 14 + 1, 3, 1, 12) and m[1][:5] == (0, 0, 0, 0, 0)
    assert quality_rules.keep_good(docs).columns == docs.columns and quality_rules.keep_good(empty).count() == 0


def test_language_model_base_scores_and_order(docs, empty):
    rows = language_model.score_texts(docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False)))).collect()
    assert len(rows) == docs.count() and all(np.isfinite(r.score) for r in rows)
    texts = [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    counts = Counter(lower(w) for i, t in texts if i is None or i % 4 != 1 for w in [*t, "\0"])
    total, distinct = sum(counts.values()), len(counts)
    for i, words in texts:
        want = sum(np.log10((counts[lower(w)] + 0.1) / (total + 0.1 * (distinct + 1))) for w in [*words, "\0"])
        assert any(r.doc_id == i and abs(r.base_score - want) < 1e-6 for r in rows)
    assert language_model.score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_language_model_learns_whole_texts(spark):
    late = "red green blue " * 150
    rows = [(i, f"{'x' * 6000} {late}", False) for i in range(640)] + [(999, late, True)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1))
    new = found.where("held_out").first()
    assert new.score / new.n_tokens > -0.1  # a third of the words each: -0.48 without their order


def test_language_of_odd_texts(spark, docs, empty):
    rows = [(i, " ".join(["the and of"] * 9 if i % 2 else ["der und das"] * 9), "en" if i % 2 else "de") for i in range(60)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([("the of",), ("und der",), (None,), ("12 !",), ("",), ("the" * 9000,)], "text string")
    got = [r.x for r in odd.select(language_id.identify(model, F.col("text")).alias("x")).collect()]
    assert [x.lang_pred for x in got[:5]] == ["en", "de", "und", "und", "und"] and all(0 <= x.score <= 1 for x in got)
    assert language_id.fit(empty) is None


def test_url_rules_and_model(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en/12", "http://x.org/a", "http://b.com/fr/1", "http://b.com/de/1", "no scheme", None, "http://notorg/a", "ftp://x.net#f/a"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert [got[i].rule for i in range(9)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None, None]
    assert (got[0].host, got[0].path, got[8].host, got[8].path, got[5].host) == ("a.example.org", "/es/1", "x.net", "", "")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    learned = [(i, f"http://{'good' if i % 2 else 'spam'}{i}.{'org/a' if i % 2 else 'com/de/'}") for i in range(400)] + [(900, "http://good7.net/a"), (901, "http://spam8.net/de/")]
    verdict = {r.page_id: r.verdict for r in url_filter.judge(spark.createDataFrame(learned, "page_id long, url string")).collect()}
    assert (verdict[900], verdict[901]) == ("allow", "block")
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_texts_are_taken_in_batches_of_bounded_size():
    from platewise.llm.words import small_batches

    batch = pa.record_batch([pa.array(["word " * 20_000] * 50)], ["text"])  # 100 kB each
    sizes = [len(b) for b in small_batches([batch])]
    assert sum(sizes) == 50 and max(sizes) <= 11


def test_packing_on_its_own_bounds_its_batches_of_text(spark, monkeypatch):
    import corpus_pipeline

    monkeypatch.setenv("TOKENIZER_DIR", "/tokenizers")  # only named, as nothing is encoded here
    docs = spark.createDataFrame([(1, "a", "en", "web")], "doc_id long, text string, lang string, source string")
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "99999999")
        corpus_pipeline.pack_sequences(spark, docs, "")
        assert int(spark.conf.get(size)) == corpus_pipeline.ENCODED_BYTES
    finally:
        spark.conf.set(size, before)
