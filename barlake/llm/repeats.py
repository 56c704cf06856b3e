"""Shared steps of the two operators that remove repeated passages.

A *window* is a fixed number of consecutive units (bytes or words) of one document.  Each window
has an *anchor*: the short run of units in it with the smallest hash.  Equal windows have equal
anchors, so only passages around an anchor that occurs at least twice can repeat.  Consecutive
windows with one anchor form a *fragment*, the piece of text that the operators compare.

An anchor in a common line can have any number of distinct fragments.  Such a crowded anchor gives
way to longer ones: its windows are dealt out by their distance to it, and the text that all windows
of one range of distances share is their new anchor.  Equal windows have equal distances, so they
still meet.  The last anchors are whole windows, which have one fragment each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.textblocks import RangeHashes, sliding_minimum, text_blocks, text_keys
from barlake.session import new_work_dir

#: Turns the bytes and offsets of a block into one value per unit and the units' offsets.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

#: Windows that may share an anchor in place of a crowded one, step by step.
NARROWER = (16, 1)

FRAGMENT_SCHEMA = "anchor long, digest long, key_a long, key_b long, first int, windows int"
_ARROW = pa.schema(
    [(n, pa.int64()) for n in ("anchor", "digest", "key_a", "key_b")] + [(n, pa.int32()) for n in ("first", "windows")]
)


def fragments(docs: DataFrame, units: Units, window: int, gram: int, crowded: Sequence[np.ndarray] = ()) -> DataFrame:
    """One row for each fragment of each document: its anchor, a digest of its whole content, the
    text it stands in, its first window and its number of windows.

    With ``crowded``, the crowded anchors of each step so far, only the fragments of the next step.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            values, bounds = units(data, offsets)
            if len(values) < window:
                continue
            hashes = RangeHashes(values)
            grams = hashes.grams(gram)
            anchors = sliding_minimum(grams, window - gram + 1)
            doc = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(bounds))[: len(anchors)]
            starts = np.flatnonzero(np.arange(window, window + len(anchors)) <= bounds[1:][doc])
            if not len(starts):
                continue
            anchors, doc = anchors[starts], doc[starts]
            fresh = np.flatnonzero((anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])) + 1
            heads = np.concatenate([[0], fresh])
            tails = np.concatenate([fresh, [len(starts)]]) - 1
            first, last, owner, at = starts[heads], starts[tails], doc[heads], anchors[heads]
            names = grams[at]
            for crowd, width in zip(crowded, NARROWER, strict=False):
                full = np.isin(names, crowd)
                first, last, owner, at = first[full], last[full], owner[full], at[full]
                far = (at - first) // width
                parts = far - (at - last) // width + 1
                part = np.repeat(np.arange(len(parts)), parts)
                near = far[part] - (np.arange(len(part)) - np.repeat(np.cumsum(parts) - parts, parts))
                owner, at = owner[part], at[part]
                shared = at - width * near  # where the last window of this range of distances starts
                first, last = np.maximum(first[part], shared - width + 1), np.minimum(last[part], shared)
                names = hashes.of(shared, shared - width + 1 + window)
            if not len(first):
                continue
            # a whole window as anchor needs a digest that is independent of it
            digests = RangeHashes(values, 1) if crowded else hashes
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names.view(np.int64)),
                    pa.array(digests.of(first, last + window).view(np.int64)),
                    rows.column("key_a").take(pa.array(owner)),
                    rows.column("key_b").take(pa.array(owner)),
                    pa.array((first - bounds[owner]).astype(np.int32)),
                    pa.array((last - first + 1).astype(np.int32)),
                ],
                schema=_ARROW,
            )

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), *text_keys(F.col("text")))
    return texts.mapInArrow(cut, FRAGMENT_SCHEMA)


def repeated_fragments(docs: DataFrame, units: Units, window: int, gram: int, crowd: int | None = None) -> DataFrame:
    """The fragments around anchors that occur at least twice, written under ``spark.checkpoint.dir``.

    Most text is unique and ends here; later steps read this table instead of all texts.  With
    ``crowd``, no anchor has more distinct fragments than that.  The names of crowded anchors pass
    through the driver; there is at most one for every ``crowd`` fragments.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "repeats")
    crowded: list[np.ndarray] = []
    settled = None
    while True:
        found = fragments(docs, units, window, gram, crowded)
        busy = found.groupBy("anchor").count().where("count > 1")
        if crowd is None:
            busy = busy.select("anchor")
        path = f"{folder}/fragments_{len(crowded)}"
        found.join(busy, "anchor").write.option("compression", "zstd").parquet(path)
        placed = spark.read.schema(FRAGMENT_SCHEMA).parquet(path)
        full = None
        if crowd is not None and len(crowded) < len(NARROWER):
            often = spark.read.schema("anchor long, digest long, count long").parquet(path).where(F.col("count") > crowd)
            full = often.groupBy("anchor").agg(F.count_distinct("digest").alias("n")).where(F.col("n") > crowd).select("anchor").toArrow()
        if full:
            placed = placed.join(F.broadcast(spark.createDataFrame(full)), "anchor", "left_anti")
        settled = placed if settled is None else settled.unionByName(placed)
        if not full:
            return settled
        crowded.append(full["anchor"].to_numpy().view(np.uint64))


def distinct_fragments(placed: DataFrame) -> DataFrame:
    """Each distinct fragment once.

    Columns: anchor, digest, windows, copies (its occurrences), key_a, key_b and first (one place
    where it stands) and rivals (the number of distinct fragments around the anchor).
    """
    place = [F.first(c).alias(c) for c in ("key_a", "key_b", "first")]
    distinct = placed.groupBy("anchor", "digest", "windows").agg(F.count("*").alias("copies"), *place)
    rivals = distinct.groupBy("anchor").agg(F.count("*").alias("rivals"))
    return distinct.join(rivals, "anchor")


def _by_text(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` (null text: empty) with what was found for their texts.

    All columns come along each time, so Spark moves the texts once for all such joins."""
    keyed = docs.withColumn("text", F.coalesce("text", F.lit("")))
    key_a, key_b = text_keys(F.col("text"))
    named = found.withColumnsRenamed({"key_a": "_key_a", "key_b": "_key_b"}).hint("shuffle_hash")
    same = (F.col("_a") == F.col("_key_a")) & (F.col("_b") == F.col("_key_b"))
    return keyed.withColumns({"_a": key_a, "_b": key_b}).join(named, same, how).drop("_key_a", "_key_b")


def with_samples(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts hold samples, with the fragments to cut from them as ``_wanted``
    and the keys of the text as ``_a`` and ``_b``."""
    wanted = distinct.groupBy("key_a", "key_b").agg(
        F.collect_list(F.struct("anchor", "digest", "first", "windows", "copies", "rivals")).alias("wanted")
    )
    return _by_text(docs, wanted.withColumnRenamed("wanted", "_wanted"), "inner")


def repeated_spans(placed: DataFrame, repeated: DataFrame) -> DataFrame:
    """Per text, the runs of windows that repeat: (key_a, key_b, spans of first and last window).

    ``repeated`` holds (anchor, digest, runs) with the repeated windows of a fragment, counted from
    its first.  Copies of a text give the same spans once.
    """
    marked = placed.join(repeated, ["anchor", "digest"]).select(
        "key_a", "key_b", F.expr("transform(runs, r -> struct(first + r.low as low, first + r.high as high))").alias("runs")
    )
    return marked.groupBy("key_a", "key_b").agg(F.flatten(F.collect_set("runs")).alias("spans"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """All rows of ``docs`` with text (null: empty) and the repeated window runs of it."""
    return _by_text(docs, spans.withColumnRenamed("spans", "_spans"), "left").drop("_a", "_b")


def covered_units(spans: pa.Array, bounds: np.ndarray, window: int) -> np.ndarray:
    """Mask over the units of a block: true where a repeated window covers the unit."""
    change = np.zeros(int(bounds[-1]) + 1, np.int64)
    runs = spans.flatten()
    if len(runs):
        sizes = np.diff(np.concatenate([[0], np.cumsum(spans.value_lengths().fill_null(0).to_numpy(False))]))
        base = np.repeat(bounds[:-1], sizes)
        np.add.at(change, base + runs.field("low").to_numpy(False), 1)
        np.add.at(change, base + runs.field("high").to_numpy(False) + window, -1)
    return np.cumsum(change)[:-1] > 0
