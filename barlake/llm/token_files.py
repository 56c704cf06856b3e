"""Token ids in ORC files, in the order of the document ids.

ORC keeps the ids in run-length encoded integer streams, cut into stripes that tasks read side by
side.  Row indexes and Bloom filters on the document id let a reader skip stripes and row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.byte_pairs import ranked_blocks

#: The id that closes each document.
END_ID = 1
#: Settings of the ORC writer: rows per index entry, filtered column and its false positive rate.
ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of every document, closed by ``end_id``, to ORC files in ascending order of doc_id.

    Rows are doc_id, ids, part (the number of the file in order), and before and after (the ids in the file up to
    the document and with it).  Null ids come first; documents of one id are ordered by text; a null or empty text has the end
    id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for rows, ids, bounds in ranked_blocks(batches, "text", tokenizer, end_id):
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
            numbers = pa.array(np.full(len(rows), part, np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), lists, numbers, pa.array(before + bounds[:-1]), pa.array(before + bounds[1:])],
                ["doc_id", "ids", "part", "before", "after"],
            )
            before += int(bounds[-1])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = ordered.mapInArrow(encode, f"doc_id {kind}, ids array<int>, part int, before long, after long")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files with doc_id, ids and start, the number of ids of all documents before."""
    rows = spark.read.orc(path)
    sizes = rows.groupBy("part").agg(F.max("after").alias("size"))  # one row per file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select("doc_id", "ids", (F.col("offset") + F.col("before")).alias("start"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ids by n_tokens and ids_crc32, the checksum of the ids as little-endian 32-bit integers."""
    names = [c for c in tokens.columns if c != "ids"]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = memoryview(lists.flatten().to_numpy().astype("<u4").tobytes())
            ends = np.cumsum(lists.value_lengths().to_numpy()) * 4
            sums = [zlib.crc32(data[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)] if len(ends) else []
            columns = [*(batch.column(n) for n in names), lists.value_lengths().cast(pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(sum_up, tokens.select(*names).schema.add("n_tokens", "long").add("ids_crc32", "long"))
