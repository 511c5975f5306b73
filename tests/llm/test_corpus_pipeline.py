"""The stages of the corpus pipeline. All texts are made up for the tests."""

import os
import random
import time
from collections import Counter

import corpus_pipeline
from labrecon.llm import repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def invented(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


def corpus(spark, rows):
    return spark.createDataFrame([(key, text, "aa", "s", len(text)) for key, text in rows], SCHEMA)


def test_one_of_repeated_rows_and_passages_stays(spark):
    rng = random.Random(4)
    twice, quoted, other, nameless = (invented(rng, 90) for _ in range(4))
    around = invented(rng, 900), invented(rng, 900)
    rows = [(1, twice), (1, twice), (2, quoted), (3, quoted.join(around)), (4, other), (4, invented(rng, 80)), (None, nameless), (None, nameless)]
    docs = corpus(spark, rows)
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    found = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert [k for k, _ in found] == [0, 1, 2, 3, 4, 4]
    assert dict(found[:3]) == {0: nameless, 1: twice, 2: quoted} and other in dict(found[4:5] + [(5, found[5][1])]).values()
    assert len(found[3][1]) <= len("".join(around)) + 2


def test_first_place_of_a_passage_stays(spark):
    rng = random.Random(6)
    base = [invented(rng, 90) for _ in range(4)]
    texts = ["x" * 450, *("".join(rng.choices(base, k=3)) + invented(rng, 30) for _ in range(12)), "ab" * 300, base[0]]
    first, expected = {}, []
    for i, t in enumerate(texts):
        cut = set()
        for at in range(len(t) - 199):
            place = first.setdefault(t[at:at + 200], (i, at))
            if place[0] != i or at - place[1] >= 200:
                cut.update(range(at, at + 200))
        expected.append("".join(c for j, c in enumerate(t) if j not in cut))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = repeated_passages.remove_repeated(docs, keep_first=True).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == dict(enumerate(expected))
    assert expected[0] == "x" * 200


def test_finding_passages_leaves_no_shuffle_files(spark):
    """They hold all texts, so they go before the surroundings of possible repeats are compared."""
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("|").split("|") if "shuffle_" in name}

    rng = random.Random(7)
    passage = invented(rng, 90)
    docs = spark.createDataFrame([(i, (passage + invented(rng, 60)).encode()) for i in range(20)], "doc_id long, raw binary")
    before = shuffle_files()
    spans = repeated_passages.repeated_spans(docs)
    for _ in range(50):  # Spark removes them in the background
        if not (left := shuffle_files() - before):
            break
        time.sleep(0.2)
    assert not left and spans.count() == 20


def test_mix_takes_each_row_as_often_as_planned(spark):
    rows = [(7, f"short text {i}") for i in range(5)] + [(None, f"nameless text {i}") for i in range(5)] + [(i, f"text number {i}") for i in range(10, 20)]
    found = Counter(r.text for r in corpus_pipeline.mix_sources(spark, corpus(spark, rows), "").collect())
    # The only source is taken one and a half times.
    assert set(found) == {t for _, t in rows} and set(found.values()) == {1, 2} and found.total() == 30


def test_training_order_reaches_the_token_ids(spark):
    """Each source's share of the words moves with the schedule, and every occurrence has its text's ids."""
    from tokenizers import Tokenizer

    rng = random.Random(9)
    rows = [(i, invented(rng, rng.randint(5, 15)) if i % 50 else "", "aa", "abc"[i % 3], 0) for i in range(900)]
    docs = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    found = corpus_pipeline.encode(spark, docs, "").repartition(5).sort("training_position").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: library.encode(text, add_special_tokens=False).ids for i, text, *_ in rows}
    assert all(r.ids == ids[r.doc_id] for r in found)
    quarters = [Counter(r.source for r in found if q / 4 <= r.training_position < (q + 1) / 4) for q in range(4)]
    # The first source's weight falls from 4 to 2, the third one's rises from 1 to 3.
    assert [q["a"] for q in quarters] == sorted((q["a"] for q in quarters), reverse=True) and quarters[0]["a"] > 1.2 * quarters[3]["a"]
    assert [q["c"] for q in quarters] == sorted(q["c"] for q in quarters) and quarters[3]["c"] > 1.5 * quarters[0]["c"]


def test_python_functions_run_once_for_each_text(spark):
    """Plans hold the language network and the encoder once."""
    from labrecon.llm import bpe

    docs = spark.createDataFrame([(i, f"made up text {'ab'[i % 2] * 5}", "ab"[i % 2], "s", 0) for i in range(40)], SCHEMA)
    calls = lambda df, name: sum(line.count(f"{name}(") for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines())
    assert calls(corpus_pipeline.keep_known_languages(spark, docs, ""), "predict") == 1
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), docs)
    ids = docs.select(tokenizer.encode(docs.text).alias("ids"))
    assert calls(ids.select("ids", tokenizer.decode(ids.ids)).where("size(ids) > 1"), "ids") == 1


def test_stages_on_an_empty_table(spark):
    docs = corpus(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_junk_and_unknown_languages_go(spark):
    rng = random.Random(8)
    lexicon = {lang: [invented(rng, 1, letters) for _ in range(60)] for lang, letters in (("aa", "abcdefgh"), ("bb", "efghijkl"), ("cc", "ijklmnop"))}
    draw = lambda lang: " ".join(rng.choices(lexicon[lang], k=60))
    labelled = [(i, draw(lang), lang, "s", 0) for i, lang in enumerate(["aa", "bb"] * 150)]
    fresh = [(1000 + i, draw("aa"), None, "s", 0) for i in range(40)]
    strange = [(2000 + i, draw("cc"), None, "s", 0) for i in range(40)]
    junk = [(3000 + i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789+/", k=300)), None, "s", 0) for i in range(40)]
    found = Counter()
    for r in corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(labelled + fresh + strange + junk, SCHEMA), "").collect():
        found[r.doc_id // 1000] += 1
        assert r.lang == "aa" or r.doc_id < 1000
    assert found[0] >= 290 and found[1] >= 38 and not found[2] and not found[3]
