"""Aligned tokens, their links and the counts of pairs against a plain loop over all documents."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from corpus import documents, made_up_rows
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barlake.llm import token_links
from barlake.llm.byte_pairs import RankEncoder, WordRankEncoder, rank_encoder, token_bytes

ODD = ["a", " ", "   x", "▁", "a ▁b", "<|endoftext|> </s>", "\x00\t\n\n\n  y", "é \U0001f600\U0001f601 ༀ中文字", "a　 b",
       " " * 3000 + "x" + " " * 50, "\n" * 999 + " " * 77, "word" * 3000, "don't 'S 123456789", "中" * 500]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _brute(rows, paths):
    a_side, b_side = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_side.encode_special_tokens = True
    spelt = {i: t for t, i in token_bytes(paths[0]).items()}

    def piece(i):
        text = b_side.id_to_piece(i)
        return bytes([int(text[1:-1], 16)]) if b_side.is_byte(i) else text.replace("▁", " ").encode()

    linked, out = [], []
    for doc_id, text, *_ in rows:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        whole = f" {text}".encode() if text else b""
        if b"".join(spelt[i] for i in a) != whole or b"".join(map(piece, b)) != whole:
            a = b = []
        groups, here, at_a, at_b = [], ([], []), 0, 0
        left_a, left_b = list(a), list(b)
        while left_a or left_b:
            if at_a <= at_b and left_a:
                here[0].append(left_a.pop(0))
                at_a += len(spelt[here[0][-1]])
            else:
                here[1].append(left_b.pop(0))
                at_b += len(piece(here[1][-1]))
            if at_a == at_b and here[0] and here[1]:
                groups.append(here)
                here = ([], [])
        linked.append(Counter())
        for one, other in groups:
            for x, n in Counter(one).items():
                for y, m in Counter(other).items():
                    linked[-1][x, y] += n * m
        out.append((doc_id, len(a), len(b), len(groups), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)))
    count = Counter(pair for links in linked for pair in links)
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    return count, linked, [
        (*row[:4], links.total(), sum(n for p, n in links.items() if count[p] == highest[p[0]]), sum(n * count[p] for p, n in links.items()), row[4])
        for row, links in zip(out, linked, strict=True)
    ]


def _rows():
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choices(["ab", " ", "é", "\n", "the ", "tion", "."], k=draw.randint(1, 80))) for _ in range(150)]
    return [*made_up_rows(), *((5000 + i, t, "en", "made up", len(t)) for i, t in enumerate(texts))]


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.mark.parametrize("pairs,docs", [(2_000_000, 1 << 16), (300, 16)])
def test_matches_a_plain_loop(spark, paths, monkeypatch, pairs, docs):
    monkeypatch.setattr(token_links, "BLOCK_PAIRS", pairs)
    monkeypatch.setattr(token_links, "BLOCK_DOCS", docs)
    found = token_links.link_tokens(documents(spark, _rows()), *paths).select(*COLUMNS)
    expected = _brute(_rows(), paths)[2]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_digest_and_empty_table(spark, paths):
    row = (1, "a made-up text", "en", "made up", None)
    groups, digest = (token_links.link_tokens(documents(spark, [row]), *paths, digest=d).first().groups for d in (False, True))
    assert hashlib.sha256(groups.encode()).hexdigest() == digest
    assert token_links.link_tokens(documents(spark, []), *paths).count() == 0


def test_pair_counts(spark):
    """Three documents link a made-up pair once, twice and six times."""
    keys, links = token_links.np.array([(7 << 16) + doc for doc in (0, 9, 300)]), token_links.np.array([1, 2, 6])
    index = token_links._bitmaps(keys, links, 5)
    frame = spark.createDataFrame(token_links.pa.table(index))
    assert [tuple(r) for r in token_links.pair_counts(frame).collect()] == [(1, 2, 3, 9)]


def test_ids_of_odd_texts(paths):
    library, ranks = Tokenizer.from_file(paths[0]), RankEncoder(paths[0])
    for text in ("a <|endoftext|>b", "<|endoftext|>", "plain"):
        assert ranks.encode(text, special=True).tolist() == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = True
    for text in [*(r[1] or "" for r in _rows()), " " * 2_000_000 + "x"]:
        assert ranks.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_ids_of_marked_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, ranks = Tokenizer.from_file(path), rank_encoder(path)
    assert isinstance(ranks, WordRankEncoder)
    for text in ("a <|endoftext|>b", "<|startoftext|>", "Plain  words", ""):
        assert ranks.encode(text, special=True).tolist() == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = True
    rng = random.Random(3)
    letters = [*"abcstmdrevlST", "'s", "'", "'LL", " ", "\n", "\x1c", "\x85", "\u180e", "\u200b", ".", ",!", "12", "\u00bd", "e\u0301", "\u00c9", "\u03a3", "\u0130", "\u4e2d"]
    made_up = ["".join(rng.choices(letters, k=rng.randint(1, 15))) for _ in range(5000)]
    for text in [*ODD, *made_up]:
        assert ranks.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text
