"""Decontamination, quality, page text, URL rules, packing and token files on small made-up rows."""

import zlib
from itertools import combinations
from math import comb

import numpy as np
import pytest
from corpus import documents, made_up_rows
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm import quality_rules
from barlake.llm.decontamination import _seeds, benchmark_overlaps, drop_contaminated
from barlake.llm.main_text import extract_main_text
from barlake.llm.packing import pack_documents, piece_lengths
from barlake.llm.quality_model import fit_quality_model, score_quality
from barlake.llm.token_files import read_token_files, write_token_files
from barlake.llm.tokens import tokenizer_path
from barlake.llm.url_rules import RULES, judge_urls


def test_passages_are_found_after_substitutions(spark):
    rows = made_up_rows()
    item = [f"item{i}" for i in range(30)]
    changed = ["other" if i % 6 == 5 else w.upper() for i, w in enumerate(item)]
    rows += [(900, " ".join(["start", *item, "end"]), "en", "", 0), (901, " ".join([*"abc", *changed, "!"]), "en", "", 0)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    docs = documents(spark, rows)
    found = {(r.doc_id, r.item_id): r.n_agree for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(900, 7): 30, (901, 7): 25}
    assert drop_contaminated(docs, benchmark).count() == len(rows) - 2
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_every_copied_part_of_an_item_is_reported(spark):
    item = [f"item{i}" for i in range(59)]
    text = " ".join(["start", *item[:15], *(f"other{i}" for i in range(29)), *item[-15:]])
    docs = documents(spark, [(1, text, "en", "made up", len(text))])
    found = benchmark_overlaps(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.doc_at, r.item_at, r.n_words, r.n_agree) for r in found) == [(1, 0, 15, 15), (45, 44, 15, 15)]


def test_seeds_find_all_items_of_15_words_with_3_replaced():
    item = np.arange(15, dtype=np.uint64)
    seeds = set(np.concatenate([s for _, s in _seeds(item, np.array([0, 15]))]).tolist())
    for places in combinations(range(15), 3):
        changed = item.copy()
        changed[list(places)] += np.uint64(100)
        assert any(seeds & set(found.tolist()) for _, found in _seeds(changed, np.array([0, 15]))), places


def _labelled(spark):
    good = [(i, f"{r[1]} and more of it.", "en", "", 0) for i, r in enumerate(made_up_rows(2, 120)[:120])]
    bad = [(1000 + i, " ".join(f"{w}%%%" for w in r[1].split()), "en", "", 0) for i, r in enumerate(good)]
    labels = spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in good + bad], "doc_id long, quality int")
    return documents(spark, good + bad), labels


def test_quality_model_on_held_out_documents(spark):
    docs, labels = _labelled(spark)
    model = fit_quality_model(docs, labels.where("doc_id % 3 != 1"))
    found = score_quality(docs.where("doc_id % 3 = 1"), model).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.95
    odd = score_quality(documents(spark), model)
    assert odd.where("score between 0 and 1").count() == len(made_up_rows())
    assert {r.score for r in score_quality(docs, fit_quality_model(docs, labels.limit(0))).collect()} == {0.5}


def test_quality_rules_keep_good_documents(spark):
    docs, labels = _labelled(spark)
    judged = quality_rules.apply_quality_rules(docs, labels).where("not base_failed").join(labels, "doc_id")
    assert judged.where("quality = 1 and not kept").count() == 0
    assert judged.where("quality = 0 and kept").count() == 0
    assert quality_rules.apply_quality_rules(documents(spark), labels.limit(0)).where("kept = base_failed").count() == 0


@pytest.mark.parametrize(("trials", "hits"), [(10, 0), (60, 3), (500, 20), (40, 40)])
def test_binomial_tail(spark, trials, hits):
    exact = sum(comb(trials, i) * 0.05**i * 0.95 ** (trials - i) for i in range(hits + 1))
    tail = quality_rules.binomial_tail(F.lit(trials).cast("long"), F.lit(hits).cast("long"), 0.05)
    assert spark.range(1).select(tail.alias("p")).first().p == pytest.approx(exact)


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body><nav><a>Menu</a></nav><div class='ad-box'>Buy</div>"
        "<article><h1>Head &amp; more</h1><p>First\n <b>line</b><p>Second<form>Name</form><section id=comments>Me too</section></article>"
        "<footer>Foot</footer>"
    )
    plain = "<body><div class=top><ul class=menu><li>Menu</ul></div><div class=text><p>Body {}</p><p>of text {}</p></div><div>Same on all pages</div>"
    rows = [(1, "http://a.b/1", page), (2, None, None), (3, "x", ""), (3, "x", ""), (4, "http://a.b/2", "no markup")]
    rows += [(10 + i, f"http://plain/{i}", plain.format(i, i * "long ")) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("old"))
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found[1] == "Head & more\nFirst line\nSecond"
    assert [found[2], found[3], found[4]] == ["", "", "no markup"]
    assert found[12] == "Body 2\nof text long long"


def test_page_text_follows_the_template(spark):
    """Teasers in article elements, a lead beside the body, and template text inside articles."""
    teaser = "<body><article>Teaser {0}</article><div class=story><p>Story {0}</p><p>goes on</p></div>"
    lead = "<body><div class=lead>Lead {0}</div><div class=text>Body {1}</div>"
    inside = "<body><article><p>Long news item {0}</p><div class=box>Read on</div></article>"
    copied = "<body><article><p>One story under many addresses</p><p>No {0}</p></article>"
    rows = []
    for i in range(8):
        long = f"{i} " + "word " * (2000 if i == 0 else 1)
        rows += [(f"http://{n}/{i}", p.format(i, long)) for n, p in (("a", teaser), ("b", lead), ("c", inside), ("d", copied))]
    found = {r.url: r.text for r in extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found["http://a/3"] == "Teaser 3\nStory 3\ngoes on"
    assert found["http://b/3"] == "Lead 3\nBody 3 word"
    assert found["http://c/3"] == "Long news item 3"
    assert found["http://d/3"] == "One story under many addresses\nNo 3"


def test_page_text_keeps_what_all_articles_have(spark):
    """A heading of all articles stays; boxes that say the same on all pages go, nested ones too, though no name tells."""
    page = (
        "<body><div><div>Home</div><div>World</div></div><div><h1>Report {0}</h1><h2>Method</h2><p>We counted {0}.</p>"
        "<section><h2>Result</h2><p>It was {0}.</p></section></div><div><p>All rights reserved</p><div>Made by us</div></div>"
    )
    rows = [(f"http://r/{i}", page.format(i)) for i in range(6)]
    pages = spark.createDataFrame(rows, "url string, html string")
    assert {r.url: r.text for r in extract_main_text(pages).collect()} == {
        f"http://r/{i}": f"Report {i}\nMethod\nWe counted {i}.\nResult\nIt was {i}." for i in range(6)
    }
    alone = extract_main_text(pages.limit(1)).first().text  # nothing to compare with
    assert alone.startswith("Home\nWorld\nReport") and alone.endswith("Made by us")
    assert extract_main_text(pages.limit(0)).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    expected = {
        "http://A.Example.ORG/es/1?x": ("example.org/es/", "block"),
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://notexample.org/en/12": ("org/", "allow"),
        "https://x.com/de/#top": ("com/de/", "block"),
        "https://x.com/it/": (None, "allow"),
        "http://x.org": (None, "allow"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in expected], "url string").withColumn("rule", F.lit("old"))
    assert {r.url: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == expected
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(expected)


def test_packing_loses_no_token(spark):
    assert all(sum(piece_lengths(n)) == n for n in range(1, 3000))
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = pack_documents(documents(spark), path).collect()
    tokenizer = Tokenizer.from_file(path)
    whole = sorted(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in made_up_rows())
    assert sum(p.length for p in pieces) == sum(map(len, whole))
    by_text = {}
    for p in pieces:
        if p.start == 0 and p.length == p.doc_tokens:
            by_text.setdefault(tuple(np.frombuffer(p.ids, "<u4").tolist()), 0)
    assert all(list(ids) in whole for ids in by_text)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert filled.get(p.sequence_id, 0) == p.offset
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024
    assert pack_documents(documents(spark, []), path).count() == 0


def test_token_files_round_trip(spark, workdir):
    path = tokenizer_path("word_bpe_49k.json")
    write_token_files(documents(spark), f"{workdir}/tokens", path)
    found = sorted(read_token_files(spark, f"{workdir}/tokens").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    rows = sorted(made_up_rows(), key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    expected, start = [], 0
    for row in rows:
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1]
        expected.append((row[0], start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [(r.doc_id, r.start, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in found] == expected
