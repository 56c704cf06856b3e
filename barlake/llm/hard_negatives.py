"""Hard negatives: rows of another label that score just below an anchor's true matches.

Each match (positive) of an anchor asks for the best negatives in a window of scores below its own,
and these windows overlap.  Their upper limits cut the scores into disjoint slots, so one pass keeps
the best few rows of each slot and every window is answered from the slots below its limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import new_work_dir, ship_package

#: Vector components that one task holds in memory; anchors stream past them.
TASK_COMPONENTS = 1 << 24
#: Rows and anchors scored at once.
TILE_ROWS, TILE_ANCHORS = 4096, 256
#: Stands for pairs that don't count; below any limit.
_NEVER = -(1 << 49)
_FOUND = "anchor_id long, slot long, found_id long, score long"


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: float = 256,
) -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    ``vectors`` has vec_id, label and embedding (other columns are ignored); ``anchors`` is a condition
    on its rows.  A component x becomes floor(scale * x), and scores are integer inner products, exact
    up to 2**49.  Higher scores come first, ties by smaller vec_id.  An anchor's positives are its first
    ``positives`` other rows of the same label; its negatives for one positive are the first
    ``negatives`` rows of other labels whose score is between the two percentages in ``window`` of the
    positive's.  A positive that scores below zero has no such row.

    Rows take no part when vec_id, label, the vector or a component is null, or a component isn't
    finite.  Of rows with the same vec_id, the one with the smallest label, then vector, counts.  Short
    vectors are filled up with zeros.  An empty table gives no rows.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    used = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = used.select("vec_id", "label", "embedding")
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    total = size["rows"] * width
    spread = min(spark.sparkContext.defaultParallelism, total >> 19)  # small tables still use all cores
    chunks = max(spread, -(-total // TASK_COMPONENTS), 1)

    first = F.min(F.struct("label", "embedding")).alias("row")
    asked = used.where(anchors).groupBy("vec_id").agg(first).select("vec_id", "row.*")
    work = new_work_dir(spark, "hard_negatives")

    everything = asked.withColumn("bounds", F.array(F.lit(-_NEVER), F.lit(_NEVER)))
    alike = _search(rows, everything, chunks, width, scale, positives, same_label=True)
    _best(alike, positives, "anchor_id").select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).write.parquet(f"{work}/positives")
    matches = spark.read.parquet(f"{work}/positives")

    low, high = (F.lit(percent) * F.col("positive_score") for percent in window)
    limits = matches.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.concat(
            F.sort_array(F.collect_set(F.floor(high / 100)), asc=False),
            F.array(F.min(F.ceil(low / 100)) - 1),
        ).alias("bounds")
    )
    others = _search(rows, asked.join(limits, "vec_id"), chunks, width, scale, negatives, same_label=False)
    kept = _best(others, negatives, "anchor_id", "slot")
    inside = (100 * F.col("score") >= low) & (100 * F.col("score") <= high)
    answers = _best(matches.join(kept, "anchor_id").where(inside), negatives, "anchor_id", "positive_id")
    return answers.select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _best(found: DataFrame, count: int, *keys: str) -> DataFrame:
    """The first ``count`` found rows of each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _search(
    rows: DataFrame, asked: DataFrame, chunks: int, width: int, scale: float, count: int, same_label: bool
) -> DataFrame:
    """The best ``count`` rows of each chunk for every anchor and slot between its ``bounds``.

    Rows are dealt into chunks of bounded size by their id, so no label or vector crowds a task, and
    every chunk gets all anchors after its rows.
    """
    chunk = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk")
    no_bounds = F.lit(None).cast("array<bigint>").alias("bounds")
    part = rows.select(chunk, "vec_id", "label", "embedding", no_bounds)
    every_chunk = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk")
    both = part.unionByName(asked.select(every_chunk, "vec_id", "label", "embedding", "bounds"))
    dealt = both.repartitionById(chunks, F.col("chunk")).sortWithinPartitions("chunk", F.col("bounds").isNotNull())

    tile = TILE_ROWS

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        chunk = None
        for batch in batches:
            for piece in _runs(batch):
                vectors = _integers(piece.column("embedding"), width, scale)
                ids, labels = (piece.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                if piece.column("bounds").null_count:
                    if chunk is not None:
                        held, chunk = [], None
                    held.append((ids, labels, vectors))
                elif held:
                    chunk = chunk or _Chunk(held, tile)
                    bounds = _bounds(piece.column("bounds"))
                    yield from chunk.best(ids, labels, vectors, bounds, count, same_label)

    return dealt.mapInArrow(scan, _FOUND)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch where rows turn into anchors or the chunk changes."""
    if not batch.num_rows:
        return
    kind = 2 * batch.column("chunk").to_numpy().astype(np.int64) + batch.column("bounds").is_valid().to_numpy(False)
    cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(start, end - start)


def _integers(lists: pa.Array, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, short ones filled up with zeros."""
    sizes = pc.list_value_length(lists).to_numpy()
    values = np.floor(scale * lists.flatten().to_numpy().astype(np.float64))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _bounds(lists: pa.Array) -> np.ndarray:
    """Limits of the slots, highest first; short lists end in empty slots."""
    sizes = pc.list_value_length(lists).to_numpy()
    values, ends = lists.flatten().to_numpy(), np.cumsum(sizes)
    at = np.minimum(np.arange(sizes.max()), sizes[:, None] - 1)
    return values[(ends - sizes)[:, None] + at]


class _Chunk:
    """The rows of one task, searched by batches of anchors."""

    def __init__(self, held: list[tuple[np.ndarray, ...]], tile: int):
        self.tile = tile
        ids, labels, vectors = (np.concatenate(part) for part in zip(*held, strict=True))
        order = np.argsort(ids, kind="stable")
        repeated = np.flatnonzero(np.diff(ids[order]) == 0)
        if len(repeated):
            order = np.array(sorted(order.tolist(), key=lambda i: (ids[i], labels[i], *vectors[i])))
            order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.longest = float(np.sqrt((self.vectors**2).sum(1).max()))
        if self.longest < 1 << 12:
            self.vectors = self.vectors.astype(np.float32)

    def best(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, count: int, same: bool
    ) -> Iterator[pa.RecordBatch]:
        """The best ``count`` rows in every slot of every anchor."""
        longest = self.longest * float(np.sqrt((vectors**2).sum(1).max()))
        if longest >= 1 << 49:
            raise ValueError("vectors are too long for exact scores")
        if longest < 1 << 24:  # whole numbers below 2**24 are exact in 32 bits
            vectors = vectors.astype(np.float32)
        for label in np.unique(labels) if same else [None]:
            mine = np.arange(len(ids)) if label is None else np.flatnonzero(labels == label)
            rows = slice(None) if label is None else np.flatnonzero(self.labels == label)
            theirs = self.ids[rows], self.labels[rows], self.vectors[rows]
            for start in range(0, len(mine), TILE_ANCHORS):
                at = mine[start : start + TILE_ANCHORS]
                yield _best_rows(ids[at], labels[at], vectors[at], bounds[at], theirs, self.tile, count, same)


def _best_rows(
    ids: np.ndarray,
    labels: np.ndarray,
    vectors: np.ndarray,
    bounds: np.ndarray,
    rows: tuple[np.ndarray, ...],
    size: int,
    count: int,
    same: bool,
) -> pa.RecordBatch:
    """Search all rows tile by tile, in ascending order of id, so that earlier rows win ties."""
    slots = bounds.shape[1] - 1
    scores = np.full((len(ids), slots, count), _NEVER)
    found = np.zeros((len(ids), slots, count), np.int64)
    for start in range(0, len(rows[0]), size):
        row_ids, row_labels, row_vectors = (part[start : start + size] for part in rows)
        tile = (vectors @ row_vectors.T).astype(np.int64)
        tile[(ids[:, None] == row_ids) if same else (labels[:, None] == row_labels)] = _NEVER
        new_scores, places = _best_in_slots(tile, bounds, count)
        scores = np.concatenate([scores, new_scores], 2)
        found = np.concatenate([found, row_ids[places]], 2)
        order = np.argsort(-scores, 2, kind="stable")[:, :, :count]
        scores, found = np.take_along_axis(scores, order, 2), np.take_along_axis(found, order, 2)
    anchor, slot, place = np.nonzero(scores > _NEVER)
    columns = ids[anchor], bounds[anchor, slot], found[anchor, slot, place], scores[anchor, slot, place]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "slot", "found_id", "score"])


def _best_in_slots(tile: np.ndarray, bounds: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and columns of the ``count`` best entries of every row of a tile in each of its slots.

    One sort serves all slots: entries up to a limit stand before as many places as there are of them.
    """
    columns = tile.shape[1]
    upto = np.stack([(tile <= limit[:, None]).sum(1) for limit in bounds.T], 1)
    tile = tile * columns + np.arange(columns - 1, -1, -1)
    tile.sort(1)
    at = upto[:, :-1, None] - 1 - np.arange(count)
    picked = np.take_along_axis(tile, np.maximum(at, 0).reshape(len(tile), -1), 1).reshape(at.shape)
    return np.where(at >= upto[:, 1:, None], picked // columns, _NEVER), columns - 1 - picked % columns
