"""Removal of word passages that repeat, by seed and extend.

Winnowed anchors of eight words are the seeds: documents meet on the anchors that occur at least
twice.  Each seed is then extended to both sides, to every window of 35 words it stands in, and
extended seeds are counted by their anchor and a digest, 64 bits each.  Neighbouring windows that
repeat join into one maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm import repeats
from barlake.llm.textblocks import RangeHashes, text_blocks, word_bounds

#: Words of the shortest repeat.
WINDOW = 35
#: Words of an anchor.
GRAM = 8

#: Runs of set bits as an array of first and last bit.
_RUNS = """transform(
    arrays_zip(
        filter(sequence(0, 63), i -> getbit(bits, i) = 1 and (i = 0 or getbit(bits, greatest(i - 1, 0)) = 0)),
        filter(sequence(0, 63), i -> getbit(bits, i) = 1 and (i = 63 or getbit(bits, least(i + 1, 63)) = 0))),
    r -> struct(r['0'] as low, r['1'] as high))"""


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = word_bounds(data, offsets)
    return RangeHashes(data).of(starts, ends), bounds


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend each wanted seed to all windows of its fragment.  A text with copies may come more than
    once; that changes no answer, as all of its windows repeat anyway."""
    for rows, data, offsets in text_blocks(batches, "text"):
        values, bounds = _words(data, offsets)
        wanted = rows.column("_wanted")
        seeds = wanted.flatten()
        base = np.repeat(bounds[:-1], wanted.value_lengths().to_numpy(False))
        windows = seeds.field("windows").to_numpy(False)
        seed = np.repeat(np.arange(len(seeds)), windows)
        at = np.arange(len(seed)) - np.repeat(np.cumsum(windows) - windows, windows)
        first = (base + seeds.field("first").to_numpy(False))[seed] + at
        digests = RangeHashes(values, 1).of(first, first + WINDOW).view(np.int64)
        taken = pa.array(seed)
        yield pa.RecordBatch.from_arrays(
            [
                *(seeds.field(n).take(taken) for n in ("anchor", "digest", "copies")),
                pa.array(at.astype(np.int32)),
                pa.array(digests),
            ],
            ["anchor", "digest", "copies", "at", "window"],
        )


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        _, _, bounds = word_bounds(data, offsets)
        gone = repeats.covered_units(rows.column("_spans"), bounds, WINDOW)
        totals = np.concatenate([[0], np.cumsum(gone)])
        removed = totals[bounds[1:]] - totals[bounds[:-1]]
        kept = []
        for doc, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            words = data[a:b].tobytes().split()
            if removed[doc]:
                words = compress(words, ~gone[bounds[doc] : bounds[doc + 1]])
            kept.append(b" ".join(words))
        names = [n for n in rows.schema.names if n != "_spans"]
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(n) for n in names), pa.array(np.diff(bounds)), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
            [*names, "n_words", "n_removed", "kept"],
        )


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window of 35 words that also starts anywhere else in ``docs``.

    Words are runs of characters other than ASCII white space.  Returns all rows and columns of
    ``docs`` plus n_words, n_removed and kept (the remaining words, joined by one space).  A null text
    has no words; texts under 35 words keep all; a row repeated in the table counts as a second place,
    so its text goes.  Windows are judged on the input and never cross documents.  The result columns
    replace columns of the same names.
    """
    docs = docs.drop("n_words", "n_removed", "kept", "_spans", "_wanted")
    placed = repeats.repeated_fragments(docs, _words, WINDOW, GRAM)
    distinct = repeats.distinct_fragments(placed)
    whole = F.expr("array(struct(0 as low, windows - 1 as high))")
    alone = distinct.where("rivals = 1").select("anchor", "digest", whole.alias("runs"))
    extended = repeats.with_samples(docs, distinct.where("rivals > 1")).mapInArrow(
        _extended, "anchor long, digest long, copies long, at int, window long"
    )
    # equal windows have equal anchors
    common = extended.groupBy("anchor", "window").agg(F.sum("copies").alias("total")).where("total > 1").drop("total")
    bits = F.expr("bit_or(shiftleft(1L, at))").alias("bits")  # a fragment has under 64 windows
    partial = extended.join(common, ["anchor", "window"]).groupBy("anchor", "digest").agg(bits)
    partial = partial.select("anchor", "digest", F.expr(_RUNS).alias("runs"))
    marked = repeats.with_spans(docs, repeats.repeated_spans(placed, alone.unionByName(partial)))
    schema = marked.drop("_spans").schema
    for name in ("n_words", "n_removed"):
        schema = schema.add(name, "long")
    return marked.mapInArrow(_removed, schema.add("kept", "string"))
