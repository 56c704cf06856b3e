"""Repeated bytes, repeated passages and similar documents against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import documents, made_up_rows
from pyspark.sql import functions as F

from barlake.llm import ngram_join, repeats, suffix_dedup
from barlake.llm.ngram_join import group_similar, keep_one_of_each_group
from barlake.llm.substring_dedup import remove_repeated_words
from barlake.llm.suffix_dedup import remove_repeated_bytes, repeated_windows


def _keep(units, size, seen):
    gone = [False] * len(units)
    for i in range(len(units) - size + 1):
        if seen[units[i : i + size]] > 1:
            gone[i : i + size] = [True] * size
    return gone


def _brute(texts, size):
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    return [_keep(t, size, seen) for t in texts]


def _check_repeated_bytes(spark, rows):
    texts = [(r[1] or "").encode() for r in rows]
    expected = []
    for row, data, gone in zip(rows, texts, _brute(texts, 200), strict=True):
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        expected.append((row[0], len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    found = remove_repeated_bytes(documents(spark, rows)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted(map(str, ((*r[:4], bytes(r[4])) for r in found))) == sorted(map(str, expected))
    assert any(e[2] for e in expected)


def test_repeated_bytes(spark):
    _check_repeated_bytes(spark, made_up_rows())


def test_repeated_bytes_around_a_common_line(spark, monkeypatch):
    """A line in all documents, in longer passages that two documents share at different places, and
    one passage that many documents share before they differ."""
    monkeypatch.setattr("barlake.llm.suffix_dedup.CROWD", 1)
    draw = random.Random(5)

    def text(n):
        return "".join(draw.choices("abcdefgh ", k=n))

    line, common = text(120), text(260)
    texts = []
    for _ in range(40):
        passage = text(draw.randint(30, 90)) + line + text(draw.randint(30, 90))
        texts += [text(draw.randint(0, 150)) + passage + text(150) for _ in range(2)]
    texts += [text(50) + common + text(150) for _ in range(20)]
    _check_repeated_bytes(spark, [*made_up_rows(), *((1000 + i, t, "en", "made up", len(t)) for i, t in enumerate(texts))])


def test_no_anchor_stays_crowded(spark):
    draw = random.Random(6)
    common = "".join(draw.choices("abcdefgh ", k=260))
    texts = ["".join(draw.choices("abcdefgh ", k=50)) + common + "".join(draw.choices("abcdefgh ", k=150)) for _ in range(20)]
    docs = documents(spark, [(i, t, "en", "made up", len(t)) for i, t in enumerate(texts)])
    placed = repeats.repeated_fragments(docs, suffix_dedup._bytes, 200, 64, 3)
    assert repeats.distinct_fragments(placed).agg({"rivals": "max"}).first()[0] <= 3


def test_texts_stay_valid_and_clashing_columns_are_replaced(spark):
    docs = documents(spark).withColumnRenamed("source", "kept").withColumnRenamed("lang", "windows")
    found = remove_repeated_bytes(docs, as_text=True)
    assert found.count() == docs.count()
    assert all("�" not in r.kept for r in found.collect())


def test_merged_transforms_find_repeats_across_shards(monkeypatch):
    monkeypatch.setattr("barlake.llm.suffix_dedup.SHARD_BYTES", 300)
    draw = np.random.default_rng(3)
    common = bytes(draw.integers(97, 100, 230, np.uint8))
    pieces = [bytes(draw.integers(97, 100, n, np.uint8)) + common + bytes(draw.integers(97, 100, 20, np.uint8)) for n in (0, 7, 41, 90)]
    seen = Counter(p[i : i + 200] for p in pieces for i in range(len(p) - 199))
    expected = [[seen[p[i : i + 200]] > 1 for i in range(len(p) - 199)] for p in pieces]
    assert [m.tolist() for m in repeated_windows(pieces, np.ones(4))] == expected


def test_merges_stay_small_when_a_batch_is_large(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MERGE_BYTES", 20_000)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 5_000)
    merged = []

    def counted(pieces, copies):
        merged.append(sum(map(len, pieces)))
        return repeated_windows(pieces, copies)

    monkeypatch.setattr(suffix_dedup, "repeated_windows", counted)
    draw = np.random.default_rng(4)
    rows = []
    for anchor in range(200):  # made-up fragments: of the three around an anchor, two share their last 210 bytes
        common, *fronts = (bytes(draw.integers(97, 123, n, np.uint8)) for n in (210, 19, 29, 240))
        rows += [(anchor, 0, 1, fronts[0] + b"A" + common), (anchor, 1, 1, fronts[1] + b"B" + common), (anchor, 2, 1, fronts[2])]
    found = [r for b in suffix_dedup._merged(iter([suffix_dedup._pieces(rows)])) for r in b.to_pylist()]
    runs = [[{"low": 20, "high": 30}], [{"low": 30, "high": 40}], []]
    assert found == [{"anchor": a, "digest": d, "runs": runs[d]} for a in range(200) for d in range(3)]
    assert sum(merged) == sum(len(r[3]) for r in rows) and max(merged) <= 25_000


def test_repeated_passages(spark):
    rows = made_up_rows()
    texts = [tuple((r[1] or "").encode().split()) for r in rows]
    expected = [
        (row[0], len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode())
        for row, words, gone in zip(rows, texts, _brute(texts, 35), strict=True)
    ]
    found = remove_repeated_words(documents(spark)).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def _components(rows):
    sets = []
    for row in rows:
        words = (row[1] or "").encode().lower().split()  # bytes: only A-Z change
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    ids = defaultdict(list)
    for row, x in zip(rows, label, strict=True):
        ids[x].append(row[0])
    return [(r[0], len(s), min((i for i in ids[x] if i is not None), default=None)) for r, s, x in zip(rows, sets, label, strict=True)]


def test_similar_documents(spark):
    found = group_similar(documents(spark)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _components(made_up_rows())))


def test_one_of_each_group_stays(spark):
    kept = keep_one_of_each_group(documents(spark))
    assert kept.columns == documents(spark).columns
    texts = [r.text for r in kept.collect()]
    assert texts.count(made_up_rows()[0][1]) == 1
    assert texts.count(None) == 1 and texts.count("") == 1


@pytest.fixture
def plain_plans(spark):
    """Plans that show before a run which shuffles are shared."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_texts_are_shuffled_once_for_passages(spark, plain_plans, capsys):
    remove_repeated_words(documents(spark)).explain()
    assert any("ReusedExchange" in line and "text#" in line for line in capsys.readouterr().out.splitlines())


def test_kept_texts_are_not_shuffled_again(spark, plain_plans, capsys):
    keep_one_of_each_group(documents(spark)).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("_row" in line or "_group" in line for line in shuffles)


def test_sets_with_many_common_keys_are_compared_once(spark):
    row = "stack(2, 1L, 2L) as set"
    keys = spark.range(100).select(F.xxhash64("id").alias("key"), F.expr(row)).withColumns({"component": F.col("set"), "asked": F.lit(True)})
    bits = {name: F.lit(0).cast("long") for name in ngram_join.PARITIES}
    sets = spark.range(1).select(F.expr(row)).withColumns({"size": F.lit(99), "shingles": F.array(), "sketch": F.array(), **bits})
    assert [tuple(r) for r in ngram_join._cross_pairs(keys, sets).collect()] == [(1, 2)]


def test_comparisons_grow_with_the_number_of_edited_copies(spark, monkeypatch):
    original = [f"w{i}" for i in range(300)]
    rows = []
    for doc in range(80):  # made-up copies with one new word, or with eight, which are too many for a link
        places = {doc % 37 + 37 * i for i in range(8 if doc % 2 else 1)}
        text = " ".join(f"new{doc}" if i in places else word for i, word in enumerate(original))
        rows.append((doc, text, "en", "web", len(text)))
    compared = []
    similar = ngram_join._similar

    def counted(pairs, sets):
        compared.append(pairs.distinct().count())
        return similar(pairs, sets)

    monkeypatch.setattr(ngram_join, "_similar", counted)
    found = group_similar(documents(spark, rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted(_components(rows))
    assert compared[-1] <= len(rows)  # what is left after the comparisons with originals


def test_empty_tables(spark):
    for operator in (remove_repeated_bytes, remove_repeated_words, group_similar):
        assert operator(documents(spark, [])).count() == 0
