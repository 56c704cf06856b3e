"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed is a mask over consecutive words: some positions must agree, the others may hold any
word.  Benchmark and documents are hashed under the same masks and joined on the hashes, so a
passage is still found after some of its words were replaced.  Around each hit, both texts are
compared word by word, and only overlaps of sufficient length and agreement count.

Case, punctuation and symbols are ignored on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.textblocks import RangeHashes, mixed, text_blocks, text_keys, word_bounds
from barlake.session import new_work_dir

#: Masks of the seeds: 1 compares the word, 0 ignores it.
MASKS = ["111111", "1110111", "11011011", "1011011001", "11110100001"]
#: Agreeing words that make an overlap count, or ``AGREEMENT`` of all words of a shorter item.
MIN_WORDS = 12
#: Smallest share of agreeing words in an overlap.
AGREEMENT = 0.8
#: Words compared on either side of the hits.
REACH = 100
#: Bits of the filter that drops nearly all document seeds before the join, and places per seed.
FILTER_BITS = 25
FILTER_PLACES = 3
#: Tasks that build the filter; each sends its bits to the driver, one after the other.
FILTER_TASKS = 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEPT = np.ones(256, bool)
_KEPT[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = False  # ASCII punctuation and symbols


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the normalised words and the offsets of the texts in them."""
    kept = _KEPT[data]
    bounds = np.concatenate([[0], np.cumsum(kept)])[offsets]
    plain = _LOWER[data[kept]]
    starts, ends, words = word_bounds(plain, bounds)
    return RangeHashes(plain).of(starts, ends), words


def _seeds(hashes: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the places where it fits into a text and the seeds there."""
    text = np.repeat(np.arange(len(words) - 1), np.diff(words))
    for number, mask in enumerate(MASKS):
        count = len(hashes) - len(mask) + 1
        if count <= 0:
            continue
        total = np.full(count, number + 1, np.uint64)
        for at, used in enumerate(mask):
            if used == "1":
                total = (total ^ hashes[at : at + count]) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(29)
        inside = np.flatnonzero(np.arange(count) + len(mask) <= words[1:][text[:count]])
        yield inside, total[inside]


def _filter_place(seeds: np.ndarray, number: int) -> np.ndarray:
    return mixed(seeds + np.uint64(number)) >> np.uint64(64 - FILTER_BITS)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        hashes, words = _word_hashes(data, offsets)
        found = list(_seeds(hashes, words))
        if not found:
            continue
        at = np.concatenate([f[0] for f in found])
        item = np.searchsorted(words, at, "right") - 1
        seeds = np.concatenate([f[1] for f in found])
        yield pa.RecordBatch.from_arrays(
            [rows.column("item_id").take(pa.array(item)), pa.array(at - words[item]), pa.array(seeds.view(np.int64))],
            ["item_id", "item_at", "seed"],
        )


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        hashes, words = _word_hashes(data, offsets)
        parts = [hashes[a:b].tobytes() for a, b in zip(words[:-1], words[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([rows.column("item_id"), pa.array(parts, pa.binary())], ["item_id", "item_words"])


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over all benchmark seeds; each partition sends one bit field."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            for i in range(FILTER_PLACES):
                bits[_filter_place(batch.column("seed").to_numpy().view(np.uint64), i)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary())], ["bits"])

    total = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in seeds.select("seed").coalesce(FILTER_TASKS).mapInArrow(gather, "bits binary").toLocalIterator():
        total |= np.frombuffer(row.bits, np.uint8)
    return total


def _overlaps(doc: np.ndarray, item: np.ndarray, shift: int) -> Iterator[tuple[int, int, int, int]]:
    """The agreeing stretches where item word i stands at document word i + shift: their start in
    both, their words and how many agree."""
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    same = item[low:high] == doc[low + shift : high + shift]
    least = min(MIN_WORDS, AGREEMENT * len(item))
    # a word that differs costs as much as the agreeing words that ``AGREEMENT`` asks for beside it
    total = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - AGREEMENT, -AGREEMENT))])
    parts = [(0, len(same))]
    while parts:
        head, tail = parts.pop()
        if same[head:tail].sum() < least:
            continue
        gain = total[head : tail + 1] - np.minimum.accumulate(total[head : tail + 1])
        end = head + int(np.argmax(gain))
        start = head + int(np.argmin(total[head : end + 1]))
        agree = int(same[start:end].sum())
        if agree >= least:
            yield low + start + shift, low + start, end - start, agree
        parts += [(head, start), (end, tail)]  # the best stretch parts the rest


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_at", "item_at", "n_words", "n_agree"]
    for batch in batches:
        rows, found = [], []
        columns = (batch.column(c).to_pylist() for c in ("words", "item_words", "shift", "first"))
        for i, (words, item, shift, first) in enumerate(zip(*columns, strict=True)):
            for at, *rest in _overlaps(np.frombuffer(words, np.uint64), np.frombuffer(item, np.uint64), shift):
                rows.append(i)
                found.append((at + first, *rest))
        values = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 4
        kept = batch.select(["doc_id", "key_a", "key_b", "item_id"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, *values], [*kept.schema.names, *names])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every overlap of a document with a benchmark item.

    Returns doc_id, key_a and key_b (digests of the text), item_id, doc_at and item_at (first word on
    either side, counted without words of punctuation alone), n_words and n_agree.  An overlap needs 12
    agreeing words, or four fifths of a shorter item, and four fifths of its words must agree.  Items or
    documents with fewer than six words, and null texts, have none.  Repeated rows and ids are reported
    each.  Stretches of documents around possible hits are written under ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    doc_kind, item_kind = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id")))
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    seeds = items.mapInArrow(_item_seeds, f"item_id {item_kind}, item_at long, seed long")
    bits = spark.sparkContext.broadcast(_seed_filter(seeds))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        wanted = np.unpackbits(bits.value).view(bool)
        for rows, data, offsets in text_blocks(batches, "text"):
            hashes, words = _word_hashes(data, offsets)
            at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for places, values in _seeds(hashes, words):
                for i in range(FILTER_PLACES):
                    kept = wanted[_filter_place(values, i)]
                    places, values = places[kept], values[kept]
                at.append(places)
                found.append(values)
            at, found = np.concatenate(at), np.concatenate(found)
            if not len(at):
                continue
            order = np.argsort(at, kind="stable")
            at, found = at[order], found[order]
            doc = np.searchsorted(words, at, "right") - 1
            cuts = np.flatnonzero((np.diff(at) > REACH) | (np.diff(doc) > 0)) + 1
            heads, tails = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(at)]])
            owner = doc[heads]
            low = np.maximum(at[heads] - REACH, words[owner])
            high = np.minimum(at[tails - 1] + REACH, words[owner + 1])
            lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(at)).astype(np.int32)), pa.array(found.view(np.int64)))
            places = pa.ListArray.from_arrays(
                pa.array(np.append(heads, len(at)).astype(np.int32)), pa.array(at - np.repeat(low, tails - heads))
            )
            taken = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows.column(c).take(taken) for c in ("doc_id", "key_a", "key_b")),
                    pa.array(number + np.arange(len(heads))),
                    pa.array(low - words[owner]),
                    pa.array([hashes[a:b].tobytes() for a, b in zip(low, high, strict=True)], pa.binary()),
                    lists,
                    places,
                ],
                ["doc_id", "key_a", "key_b", "stretch", "first", "words", "seeds", "places"],
            )
            number += len(heads)

    texts = docs.where("text is not null").select("doc_id", "text", *text_keys(F.col("text")))
    schema = f"doc_id {doc_kind}, key_a long, key_b long, stretch long, first long, words binary, seeds array<long>, places array<long>"
    folder = new_work_dir(spark, "decontamination")
    texts.mapInArrow(stretches, schema).write.parquet(f"{folder}/stretches")
    near = spark.read.schema(schema).parquet(f"{folder}/stretches")
    hits = near.select("stretch", F.inline(F.arrays_zip("seeds", "places"))).withColumnRenamed("seeds", "seed")
    aligned = hits.join(seeds, "seed").select("stretch", "item_id", (F.col("places") - F.col("item_at")).alias("shift")).distinct()
    item_words = items.mapInArrow(_item_words, f"item_id {item_kind}, item_words binary")
    return (
        aligned.join(near.drop("seeds", "places"), "stretch")
        .join(item_words, "item_id")
        .mapInArrow(
            _verified,
            f"doc_id {doc_kind}, key_a long, key_b long, item_id {item_kind}, doc_at long, item_at long, n_words long, n_agree long",
        )
        .distinct()
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that overlap a benchmark item; null texts stay."""
    leaked = benchmark_overlaps(docs, benchmark).select(F.col("key_a").alias("_a"), F.col("key_b").alias("_b")).distinct()
    key_a, key_b = text_keys(F.col("text"))
    same: Column = (F.col("_key_a") == F.col("_a")) & (F.col("_key_b") == F.col("_b"))
    return docs.withColumn("_key_a", key_a).withColumn("_key_b", key_b).join(leaked, same, "left_anti").drop("_key_a", "_key_b")
