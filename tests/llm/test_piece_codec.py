"""Ids and decoded texts equal those of the library for every whole text."""

import os
import random

import pytest
from corpus import documents, made_up_rows
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barlake.llm import piece_codec

ODD = ["", " ", "  ", "a ", " a", "a  b", "▁", "▁a ▁ b▁▁c", "</s> <s>x<unk>", "x\ty\r\n z ", "\x00 \x1f a",
       "　x ﬁ", "é \U0001f600\U0001f601 ༀ", "<0x41> ", "word" * 5000, " " * 3000 + "x", "a b " * 20000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("block", [200, 4 << 20])
def test_same_as_the_library(spark, path, monkeypatch, block):
    monkeypatch.setattr(piece_codec, "BLOCK_BYTES", block)
    draw = random.Random(2)
    texts = [*ODD, *("".join(draw.choices("ab ▁\né.", k=draw.randint(0, 60))) for _ in range(300))]
    rows = [*made_up_rows(), *((5000 + i, t, "en", "made up", len(t)) for i, t in enumerate(texts))]
    docs = documents(spark, rows).withColumnRenamed("source", "ids")
    library = SentencePieceProcessor(model_file=path)
    found = piece_codec.decode_ids(piece_codec.encode_texts(docs, path), path)
    assert found.columns == ["doc_id", "text", "lang", "n_chars", "ids", "decoded"]
    expected = [(r[0], library.encode(r[1] or "", add_eos=True)) for r in rows]
    expected = [(i, ids, library.decode(ids)) for i, ids in expected]
    assert sorted(map(repr, map(tuple, found.select("doc_id", "ids", "decoded").collect()))) == sorted(map(repr, expected))


def test_words_are_cut_and_shared(path):
    encoder = piece_codec.PieceEncoder(path)
    assert encoder.cuts
    data = b"the cat  the the "
    words, places, counts = piece_codec._distinct_words(piece_codec.np.frombuffer(data, "u1"), piece_codec.np.array([0, len(data)]))
    assert [words[p] for p in places] == ["the", "cat", " the", "the", ""] and counts.tolist() == [5]


def test_empty_table_and_null_ids(spark, path):
    assert piece_codec.encode_texts(documents(spark, []), path).count() == 0
    none = documents(spark).limit(1).select("doc_id", F.lit(None).cast("array<int>").alias("ids"))
    assert piece_codec.decode_ids(none, path).first().decoded is None
