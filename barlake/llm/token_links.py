"""How the tokens of two tokenizers correspond, and how usual each document's correspondences are.

Both tokenizers cut the same bytes.  Where both end a token, a group ends, and the tokens of a group are
linked with each other.  An inverted index keeps, for every pair of ids, which documents link it: bitmaps
over blocks of documents, of which only bytes with a bit set are stored.  Counting bits gives the
documents of a pair; the index then carries each pair's count back to its documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.byte_pairs import rank_encoder
from barlake.llm.piece_codec import piece_encoder
from barlake.llm.textblocks import text_blocks
from barlake.session import new_work_dir, ship_package

#: Documents of one bitmap; their numbers take 16 bits.
BLOCK_DOCS = 1 << 16
#: Pairs of a document that a task gathers before it writes a block of bitmaps.
BLOCK_PAIRS = 2_000_000
_DOCS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_INDEX = "a int, b int, plane int, places binary, bits binary"


def link_tokens(docs: DataFrame, path_a: str, path_b: str, digest: bool = False) -> DataFrame:
    """Align the tokens of every text by a byte-level vocabulary A and a SentencePiece model B.

    A encodes a space and the text, B the text, to which it adds the space.  Returns per row doc_id, the
    tokens n_a and n_b, n_groups, n_links, ``groups`` (``a1,a2|b1;a3|b2,b3`` in order; with ``digest`` its
    SHA-256 in hex) and, where the count of a pair is the number of documents that link it:

    * n_best: the links whose count is the highest of all pairs with their A id, ties included;
    * count_sum: the sum of the counts of all links.

    A text that is null, empty, or not given back byte for byte by both tokenizers has no tokens: zeros
    and empty groups.  Repeated rows count as documents of their own.  Other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = f"{new_work_dir(spark, 'token_links')}/aligned"
    text = F.coalesce("text", F.lit("")).alias("text")
    limits = BLOCK_DOCS, BLOCK_PAIRS

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _aligned(batches, _token_tables(path_a, path_b), digest, *limits)

    schema = f"block long, doc int, {_DOCS}, {_INDEX}"
    docs.select(F.col("doc_id").cast("long"), text).mapInArrow(align, schema).write.parquet(folder)
    aligned = spark.read.schema(schema).parquet(folder)
    index = aligned.where("a is not null").select("block", "a", "b", "plane", "places", "bits")
    pair_counts(index).write.parquet(f"{folder}_pairs")
    scores = _scores(index, spark.read.parquet(f"{folder}_pairs"))
    found = aligned.where("a is null").join(scores, ["block", "doc"], "left")
    sums = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", *sums)


def pair_counts(index: DataFrame) -> DataFrame:
    """Per pair of ids (a, b): the documents that link it and the number of links.

    Plane 0 has the documents of a pair; plane p above it has bit p - 1 of the further links.
    """
    here = F.bitmap_count("bits")
    links = F.when(F.col("plane") == 0, here).otherwise(F.shiftleft(here, 1) * F.pow(2, F.col("plane") - 2)).cast("long")
    return index.groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, here).otherwise(0)).alias("documents"), F.sum(links).alias("links")
    )


def _scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """n_best and count_sum of every document in the index.

    A pair has one row per block and plane however common it is, and a block has bounded size.
    """
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))  # at most one row per id of A
    best = (F.col("documents") == F.col("highest")).alias("best")
    scored = counts.join(F.broadcast(highest), "a").select("a", "b", "documents", best)
    posted = index.join(scored, ["a", "b"]).select("block", "plane", "places", "bits", "documents", "best")
    return posted.repartition("block").sortWithinPartitions("block").mapInArrow(
        _sum_by_document, "block long, doc int, n_best long, count_sum long"
    )


def _sum_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand the bitmaps of one block after the other and add up what their pairs give to each document."""
    block, sums = None, np.zeros((3, BLOCK_DOCS), np.int64)

    def finished() -> pa.RecordBatch:
        docs = np.flatnonzero(sums[0])
        columns = [pa.array(np.full(len(docs), block)), pa.array(docs, pa.int32()), *map(pa.array, sums[1:, docs])]
        return pa.RecordBatch.from_arrays(columns, ["block", "doc", "n_best", "count_sum"])

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)] if len(blocks) else []
        for start, end in zip(cuts, cuts[1:], strict=False):
            if block is not None and blocks[start] != block:
                yield finished()
                sums[:] = 0
            block = int(blocks[start])
            rows = batch.slice(start, end - start)
            plane, count, best = (rows.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("plane", "documents", "best"))
            bits = _flat(rows.column("bits"), np.uint8)
            row, bit = np.divmod(np.flatnonzero(np.unpackbits(bits, bitorder="little")), 8)
            docs = _flat(rows.column("places"), np.uint16)[row].astype(np.int64) * 8 + bit
            owner = np.repeat(np.arange(len(plane)), np.diff(_offsets(rows.column("bits"))))[row]
            links = np.left_shift(1, np.maximum(plane - 1, 0))
            for total, weight in zip(sums, (links, links * best, links * count), strict=True):
                np.add.at(total, docs, weight[owner])
    if block is not None:
        yield finished()


def _offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]


def _flat(column: pa.Array, kind: type) -> np.ndarray:
    """The values of all rows of a binary column, one after the other."""
    ends = _offsets(column)
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(kind) if ends[-1] else np.zeros(0, kind)


def _aligned(
    batches: Iterator[pa.RecordBatch], tokens: _Tokens, digest: bool, most_docs: int, most_pairs: int
) -> Iterator[pa.RecordBatch]:
    """One row per document, and the bitmaps of each block of documents behind them."""
    partition = TaskContext.get().partitionId()
    number, docs, kept, size = 0, 0, [], 0

    def flushed() -> pa.RecordBatch:
        keys, links = (np.concatenate(part) for part in zip(*kept, strict=True))
        return _record(_bitmaps(keys, links, tokens.size_b), (partition << 32) + number)

    for rows, data, offsets in text_blocks(batches, "text"):
        for start in range(0, len(rows), most_docs):
            part = rows.slice(start, most_docs)
            if kept and (size > most_pairs or docs + len(part) > most_docs):
                yield flushed()
                number, docs, kept, size = number + 1, 0, [], 0
            ends = offsets[start : start + len(part) + 1]
            columns, pairs = tokens.align(part.column("text"), data[ends[0] : ends[-1]], ends - ends[0], digest)
            columns |= {"doc_id": part.column("doc_id"), "doc": pa.array(np.arange(docs, docs + len(part)), pa.int32())}
            yield _record(columns, (partition << 32) + number)
            kept.append((pairs[0] + docs, pairs[1]))
            docs, size = docs + len(part), size + len(pairs[0])
    if kept:
        yield flushed()


_TYPES = {
    "block": pa.int64(), "doc": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(),
    "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(), "a": pa.int32(), "b": pa.int32(),
    "plane": pa.int32(), "places": pa.binary(), "bits": pa.binary(),
}


def _record(columns: dict[str, pa.Array], block: int) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    columns = columns | {"block": pa.array(np.full(rows, block))}
    filled = [columns[name].cast(kind) if name in columns else pa.nulls(rows, kind) for name, kind in _TYPES.items()]
    return pa.RecordBatch.from_arrays(filled, list(_TYPES))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _bitmaps(keys: np.ndarray, links: np.ndarray, size_b: int) -> dict[str, pa.Array]:
    """Bitmaps of all pairs of a block: bytes with a bit set and their places, by pair and plane."""
    keys, links = _summed(keys, links)
    parts = []
    for plane in range(int(links.max()).bit_length() + 1 if len(links) else 0):
        here = keys if plane == 0 else keys[(links - 1) >> (plane - 1) & 1 == 1]
        if not len(here):
            continue
        places = here >> 3
        first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        bits = np.bitwise_or.reduceat(np.left_shift(1, here & 7).astype(np.uint8), first)
        places = places[first]
        pairs = places >> 13
        starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        parts.append((pairs[starts], np.full(len(starts), plane), np.diff([*starts, len(pairs)]), places & 0x1FFF, bits))
    if not parts:
        parts = [tuple(np.zeros(0, np.int64) for _ in range(5))]
    pairs, planes, sizes, places, bits = (np.concatenate(part) for part in zip(*parts, strict=True))
    ends = np.concatenate([[0], np.cumsum(sizes)])

    def binary(values: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)

    names = {"a": pairs // size_b, "b": pairs % size_b, "plane": planes}
    return {k: pa.array(v) for k, v in names.items()} | {"places": binary(places.astype(np.uint16)), "bits": binary(bits.astype(np.uint8))}


@lru_cache(maxsize=1)
def _token_tables(path_a: str, path_b: str) -> _Tokens:
    """The tables of this Python worker, kept from task to task."""
    return _Tokens(path_a, path_b)


class _Tokens:
    """Aligns texts by the bytes of their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self.encoder_a, self.encoder_b = rank_encoder(path_a), piece_encoder(path_b)
        library = self.encoder_b.library
        self.size_b = library.get_piece_size()
        ids = {i: token for token, i in self.encoder_a.tokens.items()}
        bytes_a = [ids.get(i, b"") for i in range(max(ids) + 1)]
        bytes_b = [
            bytes([int(library.id_to_piece(i)[1:-1], 16)]) if library.is_byte(i)
            else b"" if library.is_control(i)
            else library.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.size_b)
        ]
        self._bytes = [(np.array(list(map(len, t))), np.frombuffer(b"".join(t), np.uint8)) for t in (bytes_a, bytes_b)]
        #: Every id of A, then of B, as text: after another of its group, then as the first.
        self._names = [f"{mark}{i}" for marks, size in ((",;", len(bytes_a)), (",|", self.size_b)) for mark in marks for i in range(size)]

    def _encoded(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of A and B and where each text's ids end."""
        found = [self.encoder_a.encode(f" {text}") for text in texts.to_pylist()]
        ids_a = np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)
        ids_b, ends_b = self.encoder_b.encode(texts, data, offsets)
        ids_b = np.delete(ids_b, ends_b[1:] - 1).astype(np.int64)  # without end ids
        return [(ids_a, np.cumsum([0, *map(len, found)])), (ids_b, ends_b - np.arange(len(ends_b)))]

    def _spelt(self, side: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined bytes of tokens, and where each ends."""
        sizes, table = self._bytes[side]
        starts, ends = (np.cumsum(sizes) - sizes)[ids], np.cumsum(sizes[ids])
        total = int(ends[-1]) if len(ends) else 0
        return table[np.repeat(starts - ends + sizes[ids], sizes[ids]) + np.arange(total)], ends

    def align(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray, digest: bool
    ) -> tuple[dict[str, pa.Array], tuple[np.ndarray, np.ndarray]]:
        """The columns of each text, and its linked pairs as (pair << 16) + text with their links."""
        sides = self._encoded(texts, data, offsets)
        raw = data.tobytes()
        good = np.diff(offsets) > 0
        for side, (ids, ends) in enumerate(sides):
            spelt, token_ends = self._spelt(side, ids)
            spelt, at = spelt.tobytes(), np.concatenate([[0], token_ends])[ends]
            for text in np.flatnonzero(good):
                whole = b" " + raw[offsets[text] : offsets[text + 1]]
                good[text] = spelt[at[text] : at[text + 1]] == whole
        counts = [np.diff(ends) * good for _, ends in sides]
        ids_a, ids_b = (ids[np.repeat(good, np.diff(ends))] for ids, ends in sides)
        # From here on all texts are one run of bytes, as A and B end a token together at the end of each.
        ends_a, ends_b = (self._spelt(side, ids)[1] for side, ids in enumerate((ids_a, ids_b)))
        shared = np.zeros((int(ends_a[-1]) if len(ends_a) else 0) + 1, np.int8)
        shared[ends_a] = 1
        shared[ends_b] += 1
        last_a, last_b = shared[ends_a] == 2, shared[ends_b] == 2
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        text_a = np.repeat(np.arange(len(texts)), counts[0])
        group_text = text_a[last_a]
        n_groups = np.bincount(group_text, minlength=len(texts))

        keys, links = _pairs(ids_a, ids_b, group_a, group_b, len(group_text), self.size_b)
        keys[:] = (keys << 16) + group_text[links[0]]
        n_links = np.bincount(keys & 0xFFFF, links[1], len(texts)).astype(np.int64) if len(keys) else np.zeros(len(texts), np.int64)
        columns = {
            "n_a": counts[0], "n_b": counts[1], "n_groups": n_groups, "n_links": n_links,
            "groups": self._written(ids_a, ids_b, group_a, group_b, counts, digest),
        }
        return {name: pa.array(values) for name, values in columns.items()}, _summed(keys, links[1])

    def _written(
        self, ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, counts: list[np.ndarray], digest: bool
    ) -> list[str]:
        """The groups of every text as text, or its digest."""
        size_a = len(self._bytes[0][0])
        first_a, first_b = (np.concatenate([[True], g[1:] != g[:-1]])[: len(g)] for g in (group_a, group_b))
        names = np.concatenate([ids_a + size_a * first_a, ids_b + self.size_b * first_b + 2 * size_a])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        written = list(map(self._names.__getitem__, names[order].tolist()))
        ends = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
        texts = ["".join(written[start:end])[1:] for start, end in zip(ends, ends[1:], strict=False)]
        return [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts] if digest else texts


def _pairs(
    ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, groups: int, size_b: int
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Every pair of ids linked in a group, with (its group, its number of links).

    Where a group has several tokens of both sides, equal ones are counted first, so that a long stretch
    of them takes no product of their numbers.
    """
    several = (np.bincount(group_a, minlength=groups) > 1) & (np.bincount(group_b, minlength=groups) > 1)
    sides = []
    for ids, group in ((ids_a, group_a), (ids_b, group_b)):
        many = several[group]
        alike, times = np.unique((group[many] << 20) + ids[many], return_counts=True)
        groups_of = np.concatenate([group[~many], alike >> 20])
        order = np.argsort(groups_of, kind="stable")
        tokens = np.concatenate([ids[~many], alike & 0xFFFFF])
        number = np.concatenate([np.ones(len(ids) - int(many.sum()), np.int64), times])
        sides.append((groups_of[order], tokens[order], number[order]))
    (group, a, times_a), (of_b, b, times_b) = sides
    sizes = np.bincount(of_b, minlength=groups)
    repeats, starts = sizes[group], (np.cumsum(sizes) - sizes)[group]
    at = np.repeat(starts - np.cumsum(repeats) + repeats, repeats) + np.arange(int(repeats.sum()))
    pairs = np.repeat(a, repeats) * size_b + b[at]
    return pairs, (np.repeat(group, repeats), np.repeat(times_a, repeats) * times_b[at])
