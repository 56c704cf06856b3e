"""Packing of tokenised documents into sequences of fixed length by harmonic classes.

A piece whose length lies between 1/(k + 1) and 1/k of the capacity belongs to class k, and a sequence
of that class takes k pieces.  So each task fills its sequences as it goes, without looking at others.
Documents are cut so that most pieces are exactly a half, a quarter, an eighth or a sixteenth of the
capacity, and their sequences leave no room.  What the tasks leave unfilled, at most one sequence per class and task,
is packed in the same way once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.byte_pairs import ranked_blocks
from barlake.session import new_work_dir

CAPACITY = 1024
#: The id that closes each document.
END_ID = 0
#: Sequence numbers that each task may use.
_PER_TASK = 1 << 40


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Cut a document: whole sequences, then exact fractions, then an end of under an eighth."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    unit = max(1, capacity // 16)
    end = rest if rest < 2 * unit else unit + rest % unit
    fractions = (size for size in (capacity // 2, capacity // 4, capacity // 8, unit) if (rest - end) & size)
    return [*pieces, *fractions, *([end] if end else [])]


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents, tokenised and closed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start (ids of the document before it), length, ids (little-endian
    unsigned 32-bit integers), doc_tokens, sequence_id and offset (its place in the sequence).  Every id
    is in exactly one piece.  A null or empty text consists of the end id alone; repeated rows are packed
    each on their own; an empty table gives no pieces.  ``capacity`` is a power of two.  Pieces are
    written under ``spark.checkpoint.dir``, as they are read twice.
    """
    if capacity & (capacity - 1):
        raise ValueError(f"the capacity must be a power of two, not {capacity}")
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "class", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() * _PER_TASK
        used = 0
        filling: dict[int, tuple[int, int, int]] = {}  # class: sequence, pieces and tokens in it
        for rows, ids, bounds in ranked_blocks(batches, "text", tokenizer, end_id):
            data = ids.astype("<u4").tobytes()
            owner, out = [], []
            for doc, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                at = low
                for length in piece_lengths(high - low, capacity):
                    kind = capacity // length
                    sequence, held, offset = filling.get(kind, (0, kind, 0))
                    if held == kind:
                        sequence, held, offset = base + used, 0, 0
                        used += 1
                    filling[kind] = sequence, held + 1, offset + length
                    owner.append(doc)
                    out.append((at - low, length, data[4 * at : 4 * (at + length)], high - low, kind, sequence, offset))
                    at += length
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(np.array(owner))), *columns], names)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, class int, sequence_id long, offset long"
    folder = new_work_dir(docs.sparkSession, "packing")
    texts.mapInArrow(pack, schema).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = docs.sparkSession.read.schema(schema).parquet(f"{folder}/pieces")

    moved = _joined_sequences(pieces, capacity)
    return pieces.join(F.broadcast(moved), "sequence_id", "left").select(
        *names[:5], F.coalesce("target", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
    )


def _joined_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Put the tasks' last sequences of each class together: (sequence_id, target, shift).

    There is at most one per class and task, so this small table may be broadcast.
    """
    task = F.floor(F.col("sequence_id") / _PER_TASK)
    last = (
        pieces.groupBy(task.alias("task"), "class")
        .agg(F.max(F.struct("sequence_id", "offset", "length")).alias("end"))
        .select("end.sequence_id", (F.col("end.offset") + F.col("end.length")).alias("filled"))
        .where(F.col("filled") <= capacity // 2)
        .withColumn("kind", F.floor(F.lit(capacity) / F.col("filled")))
    )
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("sequence_id")) - 1
    group = Window.partitionBy("kind", "bin").orderBy("sequence_id")
    return last.withColumn("bin", F.floor(rank / F.col("kind"))).select(
        "sequence_id",
        F.first("sequence_id").over(group).alias("target"),
        (F.sum("filled").over(group) - F.col("filled")).alias("shift"),
    )
