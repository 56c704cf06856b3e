"""Removal of byte strings that repeat, found by merging Burrows-Wheeler transforms.

Fragments around repeated anchors (see :mod:`barlake.llm.repeats`) are dealt into shards.  Each
shard's suffixes are sorted once into its Burrows-Wheeler transform.  The transforms are then
merged by refining their interleave: starting from one shard after the other, each pass reads the
symbol before every row and deals the rows out by it, which orders them by one more symbol.
Rows that still share an interval after the last pass begin with the same 200 bytes.  A symbol
here is a block of 40 bytes, so five passes settle 200 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm import repeats
from barlake.llm.textblocks import RangeHashes, text_blocks

#: Bytes of a repeated string.
WINDOW = 200
#: Bytes of an anchor.
GRAM = 64
#: Bytes in one symbol of the transform; divides ``WINDOW``.
SYMBOL = 40
#: Bytes of fragments merged at once, and bytes in one shard.
MERGE_BYTES = 1 << 20
SHARD_BYTES = 256 << 10
#: Most distinct fragments around one anchor, which are merged in one task.
CROWD = 4000
#: Bytes of fragments sent on at once.
SENT_BYTES = 4 << 20

_RUNS = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, offsets


def _dealt(symbols: np.ndarray) -> np.ndarray:
    """Stable order of rows by symbol."""
    keys = symbols.astype(np.int64)
    keys <<= 32
    keys |= np.arange(len(keys), dtype=np.int32)
    keys.sort()
    keys &= 0xFFFFFFFF
    return keys


def shard_transform(symbols: np.ndarray, after: np.ndarray, before: np.ndarray, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort a shard's suffixes by their first ``passes`` symbols.

    ``after`` and ``before`` name the position one symbol on and one symbol back.  Returns the sorted
    positions and the transform: the symbol before each of them.
    """
    order = np.arange(len(symbols))
    ahead = [order]
    for _ in range(passes - 1):
        ahead.append(after[ahead[-1]])
    for step in reversed(ahead):
        order = order[_dealt(symbols[step[order]])]
    return order, symbols[before[order]]


def merge_transforms(transforms: list[np.ndarray], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave shard transforms by refinement.

    Returns, in merged order, the row of the concatenated shards and its interval: rows of one
    interval agree in their first ``passes`` symbols.
    """
    sizes = [len(t) for t in transforms]
    before = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
    interval = np.zeros(len(before), np.int32)
    for _ in range(passes):
        symbols = before[_rows_of(shard)]
        dealt = _dealt(symbols)
        symbols, was = symbols[dealt], interval[dealt]
        fresh = np.concatenate([[False], (symbols[1:] != symbols[:-1]) | (was[1:] != was[:-1])])
        shard, interval = shard[dealt], np.cumsum(fresh, dtype=np.int32)
    return _rows_of(shard), interval


def _rows_of(shard: np.ndarray) -> np.ndarray:
    """The k-th entry of a shard in the interleave stands for the k-th row of its transform."""
    rows = np.empty(len(shard), np.int32)
    rows[np.argsort(shard, kind="stable")] = np.arange(len(shard), dtype=np.int32)
    return rows


def _laid_out(lengths: np.ndarray, symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each piece, and the piece and offset of each position, with pieces laid end to end.

    Every piece is followed by one symbol's width of end marks, so each chain of symbols has its own end.
    """
    ends = np.cumsum(lengths + symbol, dtype=np.int32)
    heads = ends - lengths - symbol
    owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + symbol)
    return heads, owner, np.arange(len(owner), dtype=np.int32) - heads[owner]


def _symbol_hashes(pieces: list[bytes], lengths: np.ndarray, symbol: int) -> np.ndarray:
    """Hash of the symbol at each position of a shard; 0 at end marks."""
    heads, owner, offset = _laid_out(lengths, symbol)
    inside = offset < lengths[owner]
    data = np.zeros(len(owner), np.uint8)
    data[inside] = np.frombuffer(b"".join(pieces), np.uint8)
    starts = np.flatnonzero(inside)
    hashes = np.zeros(len(owner), np.uint64)
    hashes[starts] = RangeHashes(data).of(starts, np.minimum(starts + symbol, (heads + lengths)[owner[starts]]))
    return hashes


def _rings(lengths: np.ndarray, symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """The position one symbol on and one symbol back from each position of a shard.

    Chains are closed to rings: before the first symbol of a chain stands its end mark.
    """
    heads, owner, offset = _laid_out(lengths, symbol)
    ring = (lengths + symbol)[owner]
    lap = offset % symbol
    last = lap + symbol * ((ring - 1 - lap) // symbol)
    after = np.where(offset + symbol < ring, offset + symbol, lap)
    before = np.where(offset >= symbol, offset - symbol, last)
    return heads[owner] + after, heads[owner] + before


def repeated_windows(pieces: list[bytes], copies: np.ndarray, window: int = WINDOW, symbol: int = SYMBOL) -> list[np.ndarray]:
    """For each piece, a mask over its windows: true where the window occurs at least twice.

    ``copies`` says how often each piece occurs in the corpus.
    """
    passes = window // symbol
    lengths = np.array([len(p) for p in pieces], np.int32)
    heads = np.cumsum(lengths + symbol) - lengths - symbol
    cuts = [0]
    for piece in range(1, len(pieces)):
        if heads[piece] - heads[cuts[-1]] >= SHARD_BYTES:
            cuts.append(piece)
    shards = [slice(low, high) for low, high in zip(cuts, [*cuts[1:], len(pieces)], strict=True)]
    hashes = np.concatenate([_symbol_hashes(pieces[s], lengths[s], symbol) for s in shards])
    symbols = np.unique(hashes, return_inverse=True)[1].astype(np.int32)
    del hashes
    positions, transforms = np.empty(len(symbols), np.int32), []
    for shard in shards:
        after, before = _rings(lengths[shard], symbol)
        own = slice(heads[shard.start], heads[shard.start] + len(after))
        order, transform = shard_transform(symbols[own], after, before, passes)
        positions[own] = order + own.start
        transforms.append(transform)
    del symbols
    rows, merged = merge_transforms(transforms, passes)
    interval = np.empty_like(merged)
    interval[positions[rows]] = merged
    windows = np.maximum(lengths - window + 1, 0)
    stops = np.cumsum(windows)
    starts = np.arange(windows.sum()) + np.repeat(heads - stops + windows, windows)
    interval = interval[starts]
    total = np.bincount(interval, weights=np.repeat(copies, windows))
    return np.split(total[interval] > 1, stops[:-1])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted fragments out of their texts.

    A text with copies is cut once where its rows meet.  Should it be cut again elsewhere, no answer
    changes: all of its windows repeat anyway.
    """
    seen: set[tuple[int, int]] = set()
    out: list[tuple] = []
    size = 0
    for batch in batches:
        for text, wanted, *key in zip(*(batch.column(c) for c in ("text", "_wanted", "_a", "_b")), strict=True):
            key = tuple(k.as_py() for k in key)
            if key in seen:
                continue
            seen.add(key)
            data = text.as_py().encode()
            for w in wanted.as_py():
                piece = data[w["first"] : w["first"] + w["windows"] - 1 + WINDOW]
                out.append((w["anchor"], w["digest"], w["copies"], piece))
                size += len(piece)
                if size >= SENT_BYTES:
                    yield _pieces(out)
                    out, size = [], 0
    if out:
        yield _pieces(out)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = ["anchor", "digest", "copies", "piece"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all fragments of an anchor together, about ``MERGE_BYTES`` at a time."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        masks = repeated_windows(table["piece"].to_pylist(), table["copies"].to_numpy())
        runs = []
        for mask in masks:
            edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
            runs.append([{"low": int(a), "high": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)])
        return pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks(), table["digest"].combine_chunks(), pa.array(runs, _RUNS)],
            ["anchor", "digest", "runs"],
        )

    held: list[pa.RecordBatch] = []
    size = 0
    for rows, _, _ in text_blocks(batches, "piece", SHARD_BYTES):  # a batch can hold several times MERGE_BYTES
        held.append(rows)
        size += rows.column("piece").nbytes
        if size >= MERGE_BYTES:
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if cut:
                yield settle(table.slice(0, cut).combine_chunks())
                held = table.slice(cut).to_batches()
                size = sum(b.column("piece").nbytes for b in held)
    if held:
        yield settle(pa.Table.from_batches(held).combine_chunks())


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Widen the removed bytes to whole UTF-8 characters."""
    character = np.cumsum((data & 0xC0) != 0x80)
    hit = np.zeros(int(character[-1]) + 1 if len(character) else 1, bool)
    hit[character[gone]] = True
    return hit[character]


def _removed(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        gone = repeats.covered_units(rows.column("_spans"), offsets, WINDOW)
        if as_text:
            gone = _whole_characters(data, gone)
        first = np.zeros(len(data) + 1, bool)
        first[offsets[:-1]] = True
        edges = np.flatnonzero(gone & (first[:-1] | ~np.concatenate([[False], gone[:-1]])))
        totals = np.concatenate([[0], np.cumsum(gone)])
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        names = [n for n in rows.schema.names if n != "_spans"]
        yield pa.RecordBatch.from_arrays(
            [
                *(rows.column(n) for n in names),
                pa.array(np.diff(offsets)),
                pa.array(totals[offsets[1:]] - totals[offsets[:-1]]),
                pa.array(np.searchsorted(edges, offsets[1:]) - np.searchsorted(edges, offsets[:-1])),
                pa.array(kept, pa.binary()).cast(pa.string() if as_text else pa.binary()),
            ],
            [*names, "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_bytes(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else in ``docs``.

    Returns all rows and columns of ``docs`` plus n_bytes, n_removed, n_spans (maximal removed runs)
    and kept (the remaining bytes).  A null text counts as empty; texts under 200 bytes keep all
    bytes; a row repeated in the table counts as a second place, so its text goes.  Strings are
    judged on the input, never across documents.  With ``as_text``, characters that lose a byte go whole
    and kept is a string.  The result columns replace columns of the same names.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept", "_spans", "_wanted")
    placed = repeats.repeated_fragments(docs, _bytes, WINDOW, GRAM, CROWD)
    distinct = repeats.distinct_fragments(placed)
    whole = F.expr("array(struct(0 as low, windows - 1 as high))")
    alone = distinct.where("rivals = 1").select("anchor", "digest", whole.alias("runs"))
    cut = repeats.with_samples(docs, distinct.where("rivals > 1")).mapInArrow(
        _sampled, "anchor long, digest long, copies long, piece binary"
    )
    merged = (
        cut.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_merged, "anchor long, digest long, runs array<struct<low:int,high:int>>")
        .where(F.size("runs") > 0)
    )
    marked = repeats.with_spans(docs, repeats.repeated_spans(placed, alone.unionByName(merged)))
    schema = marked.drop("_spans").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return marked.mapInArrow(lambda batches: _removed(batches, as_text), schema.add("kept", "string" if as_text else "binary"))
