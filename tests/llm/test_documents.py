"""The text operators against brute-force versions. All texts are made up for the tests."""

import math
import os
import random
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from labrecon.llm import (bpe, language_id, parity_join, permutation_index, perspectives,
                          repeated_passages, spot_signatures, training_shards)

SCHEMA = "doc_id long, text string, lang string, source string, word string, key long"


def invented(rng, n, words="abcdefgh"):
    return " ".join("".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passage, long = invented(rng, 80), invented(rng, 3000)
    base = invented(rng, 200)
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in base.split()) for _ in range(6)]
    return [None, "", "  \n", "one", "One two", "one TWO", base, base, *near, long, long[:9000] + " é end", "x" * 450,
            *(invented(rng, 40) + " " + passage + " " + invented(rng, 30) for _ in range(4)), *(invented(rng, 60) for _ in range(8))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("aa", "bb", None)[i % 3], (None, "s1", "s2")[i % 3], "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_components(docs, texts, none):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = parity_join.similar_components(docs, words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert parity_join.similar_components(none).count() == 0


def test_similar_components_store_no_shingle_sets(spark, docs, tmp_path, monkeypatch):
    """Sets take more room than the texts, so they are compared on their way and never written."""
    monkeypatch.setattr("labrecon.llm.shared_files.scratch_path", lambda spark, name: str(tmp_path / f"{name}-{uuid.uuid4().hex}"))
    parity_join.similar_components(docs, words=4, percent=85).count()
    stored = [spark.read.parquet(str(path)).columns for path in tmp_path.iterdir()]
    assert len(stored) > 3 and not any("hashes" in columns for columns in stored)


def test_long_texts_that_share_a_passage_are_told_apart_by_sketches(spark):
    """Three fifths in common is less than similar sets need; nearly equal sets are never ruled out."""
    rng = np.random.default_rng(3)
    shingles = rng.integers(0, 2**64, 9000, np.uint64)
    sets = [shingles[:5000], shingles[2000:7000], shingles[100:5000], shingles[:4000]]
    rows = [(i, parity_join.long_sketch(s).tolist()) for i, s in enumerate(sets)]
    sketches = spark.createDataFrame(rows, "i int, sketch array<long>")
    found = {(r.x, r.y): r.apart for r in sketches.alias("a").crossJoin(sketches.alias("b")).select(
        F.col("a.i").alias("x"), F.col("b.i").alias("y"), parity_join.long_distance(F.col("a.sketch"), F.col("b.sketch")).alias("apart")).collect()}
    assert len({len(sketch) for _, sketch in rows}) == 2
    assert all(apart <= len(np.setxor1d(sets[x], sets[y])) for (x, y), apart in found.items())
    # Sets of 5,000 with a similarity of 80% differ in at most 1,111 shingles.
    assert found[0, 1] > 1111 and 0 < found[0, 2] <= 100 and found[0, 3] == found[3, 0] > 500


def test_remove_repeated(docs, texts, none):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + 200] for r in raw for i in range(len(r) - 199))
    found = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}
    for k, r in enumerate(raw):
        gone = bytearray(len(r))
        for i in range(len(r) - 199):
            if seen[r[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        runs = len([p for p in bytes(gone).split(b"\0") if p])
        assert (found[k].n_bytes, found[k].n_removed, found[k].n_spans) == (len(r), sum(gone), runs)
        assert bytes(found[k].kept) == bytes(b for b, g in zip(r, gone) if not g)
    assert repeated_passages.remove_repeated(none).count() == 0


def test_encoding_agrees_with_the_library(spark, docs, texts, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["Don't <|endoftext|>STOP", "ΑΣ İx é   \x1c a_b 12²", "naïve—çà 漢字 🙂", "a" * 300]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *odd])], "doc_id long, text string")
    library, ours = Tokenizer.from_file(path), bpe.Tokenizer(spark, path, docs, lexicon_words=100)
    ids = rows.select("text", ours.encode(F.col("text")).alias("ids"))
    for r in ids.select("text", "ids", ours.decode(F.col("ids")).alias("back")).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == library.decode(r.ids, skip_special_tokens=False)
    assert none.select(bpe.Tokenizer(spark, path, none).encode(F.col("text"))).count() == 0


def test_languages_of_unseen_texts(spark, none):
    rng = random.Random(1)
    draw = lambda lang: invented(rng, 40, "abcdefgh" if lang == "one" else "fghijklm")
    rows = [(i, draw(lang), lang) for i in range(200) for lang in ("one", "two")]
    network = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([(draw(lang), lang) for _ in range(50) for lang in ("one", "two")] + [(None, "und"), ("12 !", "und")], "text string, lang string")
    found = unseen.select("lang", language_id.identify(F.col("text"), network).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 98 and all(0 <= r.f.score <= 1 for r in found)
    assert language_id.train(none) is None


def test_copies_do_not_crowd_out_other_training_texts(spark, monkeypatch):
    drawn, fit = [], language_id.fit
    monkeypatch.setattr(language_id, "fit", lambda rows, *others: drawn.extend(rows) or fit(rows, *others))
    texts = [f"text {i}" for i in range(20)]
    rows = [(t, "one") for t in texts for _ in range(50)]
    language_id.train(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=20)
    assert {bytes(r).rstrip(b"\0").decode() for r in drawn} == set(texts)


def test_fingerprints(docs, texts):
    rows = docs.select("doc_id", "text", spot_signatures.signatures(F.col("text")).alias("signatures")).collect()
    assert rows[6].signatures == rows[7].signatures and rows[0].signatures == rows[1].signatures
    prints = docs.select("doc_id", spot_signatures.signatures(F.col("text")).alias("signatures"))
    sets = {}
    for r in rows:
        sets.setdefault(frozenset(r.signatures), r.doc_id)
    expected = {frozenset((i, j)) for a, i in sets.items() for b, j in sets.items() if i < j and len(a & b) >= 0.5 * len(a | b)}
    assert {frozenset((r.left_id, r.right_id)) for r in spot_signatures.similar_fingerprints(prints, 0.5).collect()} == expected


def test_shards_round_trip(spark, docs, texts, none, tmp_path):
    tokens = lambda d: d.select("doc_id", F.col("text").cast("binary").alias("tokens"))
    rows = training_shards.write_shards(tokens(docs), str(tmp_path / "a"), record_bytes=64, stride=50).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows))) and all(r.shard == r.slot // 50 and len(r.record) == 64 for r in rows)
    back = {}
    for r in sorted(rows, key=lambda r: r.piece):
        back[r.doc_id] = back.get(r.doc_id, b"") + bytes(r.record[:r.n_bytes])
    assert back == {i: t.encode() for i, t in enumerate(texts) if t}
    assert training_shards.read_from(spark, str(tmp_path / "a"), 50, 120).count() == len(rows) - 120
    assert training_shards.write_shards(tokens(none), str(tmp_path / "b")).count() == 0


def test_nearest_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(1500)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (None, [1.0] * 16), (9004, [1.0])]
    items = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = permutation_index.nearest(items, items.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"), k=5).collect()
    vectors = {r.vec_id: r.embedding for r in items.where("vec_id < 1500").collect()}
    hits = 0
    for q in range(0, 1500, 50):
        score = {i: sum(a * b for a, b in zip(v, vectors[q])) for i, v in vectors.items() if i != q}
        best = sorted(score, key=lambda i: (-score[i], i))[:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 150 and permutation_index.nearest(items.limit(0), items.limit(0).withColumnRenamed("vec_id", "query_id")).count() == 0


def test_perspectives(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello"), (1, 1, "ann", "Hello"), (1, 2, "bob", None), (1, 3, None, "?"), (None, 0, "ann", "lost"), (2, 0, "system", "x")]
    rows = {r.perspective: r for r in perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(rows) == {"ann", "bob"}
    ann = rows["ann"]
    assert [(m.role, m.name) for m in ann.messages] == [("system", None), ("assistant", None), ("user", "bob"), ("user", "unknown")]
    assert [ann.rendered[s.start:s.end] for s in ann.loss_spans] == ["Hello<|im_end|>"]


def test_every_part_of_a_long_dialogue_has_its_instructions(spark):
    # Turns made up for the test.
    turns = [(1, 0, "system", "Be kind."), *((1, i, ("ann", "bob")[i % 2], f"turn {i}") for i in range(1, 200)), (1, 150, "system", "Be brief.")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.perspective, r.part) for r in rows) == [(p, n) for p in ("ann", "bob") for n in range(4)]
    for r in rows:
        first, *others = r.messages
        assert (first.role, first.text, first.trained) == ("system", "Be kind.", False)
        assert [m.turn for m in others if m.role != "system"] == [i for i in range(1, 200) if i // 64 == r.part]
        assert sum(m.text == "Be brief." for m in others) == (r.part == 2)
        assert all(r.rendered[s.start:s.end].startswith("turn") for s in r.loss_spans)
    assert perspectives.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
